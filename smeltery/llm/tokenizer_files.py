"""Load tokenizer definitions. They are serialised with the job, so executors do not need the files."""

import os
from collections.abc import Sequence
from pathlib import Path

from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"


def read_definition(path: str | None = None, special_tokens: Sequence[str] = ()) -> str:
    """Read the tokenizer JSON at `path`, which defaults to `DEFAULT_FILE` in the `TOKENIZER_DIR` directory.

    Any missing `special_tokens` are added in the order given.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    definition = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    if not special_tokens:
        return definition
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(list(special_tokens))
    return tokenizer.to_str()
