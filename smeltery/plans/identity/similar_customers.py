"""Identity despite misspelt names and damaged emails.

Neither a name nor an email is enough alone: there are namesakes, and families share addresses. Two records match if
name and address each differ by at most one slip, that is, if dropping at most one letter from each spelling makes them
equal. That covers a missing, extra, wrong or swapped letter. The words of a name may come in any order.

Some differences are no slips. A digit is never dropped, and neither is a letter of a short value. Where name and
address differ in the same letter, as those of John and Joan do, each confirms the other. An address that many names
share needs the exact name, and a filler such as none@unknown.invalid is no address at all.

Each record lists its shortened spellings as keys, and sharing a key is a match. So all matches are found without
comparing pairs, however many records have the same name or address.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    md5,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    substring,
    unhex,
    when,
    xxhash64,
)

from smeltery.functions.text import (
    fold_accents,
    is_blank,
    is_valid_email,
    normalize_email,
)
from smeltery.operators.components import find_connected_groups
from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.skew import with_group_totals
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver.customers import stack_customers
from smeltery.storage.scratch import materialize

MIN_FUZZY_NAME_LENGTH = 4
MIN_FUZZY_MAILBOX_LENGTH = 8
MAX_NAMES_PER_MAILBOX = 8

# Placeholder values commonly entered instead of a real email address.
_PLACEHOLDER_EMAIL_PATTERN = (
    r"\A(?:none|null|unknown|n/?a|nobody|no[._-]?(?:e?mail|reply))@|\.invalid\z"
)
_NAME_NOISE_PATTERN = r'"[^"]*"|\b(?:mr|mrs|ms|dr|jr|sr)\b|[^\p{L}\s,]'
_CUSTOMER_KEY = ("source_system", "customer_id")


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens, removing accents, titles and quoted nicknames."""
    normalized = regexp_replace(fold_accents(lower(name)), _NAME_NOISE_PATTERN, "")
    return regexp_extract_all(normalized, lit(r"(\p{L}+)"))


def normalize_mailbox(email: Column | str) -> Column:
    """Normalize an email to letters and digits, so that repeated, missing or misplaced dots and @ signs are ignored."""
    return regexp_replace(fold_accents(lower(email)), r"[^\p{L}\p{N}]", "")


def fuzzy_match_customers(customers_df: DataFrame) -> DataFrame:
    """Return the customers that match another, directly or transitively, with their latest name and email.

    Customers are keyed by source system and id. `person_id` is the smallest customer key in the matched group, and
    `n_customers` is the group size.
    """
    records_df = customers_df.filter(~is_blank("customer_id")).withColumn(
        "node", concat_ws(":", *_CUSTOMER_KEY)
    )
    normalized_df = records_df.withColumns(
        {"words": tokenize_name("full_name"), "mailbox": normalize_mailbox("email")}
    )
    is_plausible_email = is_valid_email("email") | (
        length("mailbox") >= MIN_FUZZY_MAILBOX_LENGTH
    )
    is_matchable = (
        (size("words") > 0)
        & (col("mailbox") != "")
        & is_plausible_email
        & ~normalize_email("email").rlike(_PLACEHOLDER_EMAIL_PATTERN)
    )
    match_fields_df = materialize(
        normalized_df.select(
            "node", "words", "mailbox", is_matchable.alias("usable")
        ).distinct()
    )
    match_keys_df = materialize(
        _explode_match_keys(
            materialize(_explode_address_keys(match_fields_df.filter("usable")))
        )
    )
    latest_df = keep_first(
        records_df, ["node"], Preference("ingested_at", ("full_name", "email")).order()
    )
    return latest_df.join(find_connected_groups(match_keys_df), "node").select(
        col("group_id").alias("person_id"),
        col("group_size").alias("n_customers"),
        *_CUSTOMER_KEY,
        "full_name",
        "email"
    )


def match_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers of either client who are likely the same person, regardless of their ids."""
    return fuzzy_match_customers(stack_customers(make_feed_reader(spark, folder)))


def _explode_address_keys(match_fields_df: DataFrame) -> DataFrame:
    """Explode each record by `address`: its exact mailbox, plus each deletion variant shared with another mailbox."""
    name_count = count_distinct(xxhash64(sort_array("words")))
    mailboxes_df = match_fields_df.groupBy("mailbox").agg(
        (name_count <= MAX_NAMES_PER_MAILBOX).alias("personal")
    )
    allow_typo = col("personal") & (length("mailbox") >= MIN_FUZZY_MAILBOX_LENGTH)
    variants_df = _explode_deletion_variants(
        mailboxes_df, "mailbox", allow_typo, "address", "lost_in_address"
    )
    variants_df = materialize(
        _flag_conflicts(variants_df, "address", "mailbox").filter(
            "lost_in_address = '' OR has_rival"
        )
    )
    return match_fields_df.join(variants_df.drop("has_rival"), "mailbox")


def _explode_match_keys(address_keys_df: DataFrame) -> DataFrame:
    """Generate one match key (`link`) per record, address and name variant.

    Deletion variants of a name are only needed when a different name shares the address.
    """
    token_orderings = array(
        array_join("words", ""), array_join(sort_array("words"), "")
    )
    names_df = _flag_conflicts(address_keys_df, "address", "words").withColumn(
        "name", explode(array_distinct(token_orderings))
    )
    allow_typo = (
        col("has_rival") & col("personal") & (length("name") >= MIN_FUZZY_NAME_LENGTH)
    )
    variants_df = _explode_deletion_variants(
        names_df, "name", allow_typo, "spelling", "lost_in_name"
    )
    match_key = unhex(md5(concat_ws(":", "address", "spelling"))).alias("link")
    return variants_df.filter(
        "lost_in_name = '' OR lost_in_name <> lost_in_address"
    ).select("node", match_key)


def _flag_conflicts(df: DataFrame, key_column: str, value_column: str) -> DataFrame:
    """Add a `has_rival` flag that is true when another row has the same key but a different value."""
    aggregations = {
        "lowest": (F.min, xxhash64(value_column)),
        "highest": (F.max, xxhash64(value_column)),
    }
    bounds_df = with_group_totals(
        df.withColumn("kin", xxhash64(key_column)),
        ["kin"],
        aggregations,
        spread_by=df.columns,
    )
    return bounds_df.select(
        *df.columns, (col("lowest") < col("highest")).alias("has_rival")
    )


def _explode_deletion_variants(
    df: DataFrame,
    text_column: str,
    allow_typo: Column,
    variant_column: str,
    deleted_char_column: str,
) -> DataFrame:
    """Explode each row into its original text and, where `allow_typo` is true, every single-letter deletion of it."""
    position = col("dropped")
    variant_exprs = {
        variant_column: when(position == 0, col(text_column)).otherwise(
            overlay(text_column, lit(""), position, 1)
        ),
        deleted_char_column: when(position == 0, "").otherwise(
            substring(text_column, position, 1)
        ),
    }
    return (
        df.withColumn(
            "dropped",
            explode(
                sequence(lit(0), when(allow_typo, length(text_column)).otherwise(0))
            ),
        )
        .withColumns(variant_exprs)
        .filter(~col(deleted_char_column).rlike(r"\p{N}"))
        .drop("dropped")
    )
