"""Tests for fuzzy customer matching. All names and email addresses are fictional."""

import random
from collections import defaultdict
from itertools import combinations

from smeltery.jobs import JOBS
from tests.support.tables import write_tables

EMAIL_TEMPLATES = ("none@unknown.invalid", "{}.smith@post.test")


def get_matched_groups(spark, folder, customers):
    rows = [
        {"customer_id": key, "customer_name": name, "email": email}
        for key, (name, email) in customers.items()
    ]
    groups = defaultdict(set)
    result = JOBS["match_similar_customers"](
        spark, write_tables(folder, raw_customers_c=rows)
    ).collect()
    for row in result:
        groups[row.person_id].add(row.customer_id)
    assert all(row.n_customers == len(groups[row.person_id]) for row in result)
    return {frozenset(group) for group in groups.values()}


def test_matches_typos_but_not_namesakes_relatives_or_placeholders(spark, tmp_path):
    customers = {
        "original": ("Renée Dubois", "renee.dubois@post.test"),
        "untidy": (' RENEE "Ren" Dubois, Jr.', "Renee..Dubois@@post.test "),
        "misspelt name": ("Renee Duobis", "renee.dubois.post.test"),
        "misspelt email": ("Renée Dubois", "rene.dubois@post.test"),
        "namesake": ("Renée Dubois", "rd1970@inbox.test"),
        "numbered namesake": ("Renée Dubois", "rd1971@inbox.test"),
        "relative": ("Marc Dubois", "renee.dubois@post.test"),
        "filler": ("Ola Berg", "none@unknown.invalid"),
        "other filler": ("Ivo Marek", "none@unknown.invalid"),
        "no email": ("Ola Berg", "n/a"),
        "also no email": ("Ola Berg", "n/a"),
        "no name": (None, "renee.dubois@post.test"),
    }
    expected = {frozenset({"original", "untidy", "misspelt name", "misspelt email"})}
    assert get_matched_groups(spark, tmp_path, customers) == expected


def test_handles_short_names_word_order_two_typos_and_shared_emails(spark, tmp_path):
    pairs = {
        "short": [("李 明", "lm@x.cn"), ("李 明", "lm@x.cn")],
        "turned": [
            ("Dubois, Renee", "renee.dubois@post.test"),
            ("Renee Dubois", "renee.dubois@post.test"),
        ],
        "two slips": [
            ("Ola Berg", "ola.berg@post.test"),
            ("Ola Bergh", "ola.berg@pots.test"),
        ],
        "at work": [
            ("Ivo Marek", "office@firm.test"),
            ("Ivo Marek", "office@firm.test"),
        ],
    }
    customers = {
        f"{case} {n}": customer
        for case, pair in pairs.items()
        for n, customer in enumerate(pair)
    }
    non_matches = [("李 朋", "lm@x.cn"), ("Iva Marek", "office@firm.test")]
    non_matches += [
        (f"{first} Smith", email.format(first))
        for first in ("John", "Joan")
        for email in EMAIL_TEMPLATES
    ]
    non_matches += [
        (f"Colleague {letter * 3}", "office@firm.test") for letter in "abcdefgh"
    ]
    customers |= {f"stranger {n}": customer for n, customer in enumerate(non_matches)}
    assert get_matched_groups(spark, tmp_path, customers) == {
        frozenset({f"{case} 0", f"{case} 1"}) for case in pairs
    }


def test_precision_and_recall_on_synthetic_duplicates(spark, tmp_path):
    rng = random.Random(1)

    def generate_name():
        return "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))

    def inject_typo(text):
        pos = rng.choice([i for i, char in enumerate(text) if char.isalpha()])
        return (
            text[:pos]
            + rng.choice(["", "x", text[pos] * 2, text[pos]])
            + text[pos + 1 :]
        )

    first_names = [generate_name() for _ in range(25)]
    last_names = [generate_name() for _ in range(25)]
    customers = {}
    for n in range(500):
        first = rng.choice(first_names)
        last = rng.choice(last_names)
        email = (
            f"{first}.{last}{rng.randrange(1000)}@post.test"
            if n < 450
            else "none@unknown.invalid"
        )
        customers[f"{n}"] = (f"{first} {last}", email)
        if n < 150:
            customers[f"{n} again"] = (
                inject_typo(rng.choice([f"{first} {last}", f"{last}, {first}"])),
                inject_typo(email),
            )
    expected = {frozenset({f"{n}", f"{n} again"}) for n in range(150)}
    actual = {
        frozenset(pair)
        for group in get_matched_groups(spark, tmp_path, customers)
        for pair in combinations(group, 2)
    }
    assert len(actual & expected) >= 0.98 * len(actual) and len(
        actual & expected
    ) >= 0.9 * len(expected)


def test_groups_match_brute_force_pairwise_comparison(spark, tmp_path):
    rng = random.Random(0)
    names = ["".join(rng.choices("abcde", k=rng.randint(4, 5))) for _ in range(200)]
    customers = {
        f"C{n}": (name, "".join(rng.choices("wxyz", k=4)) + "1234@p.test")
        for n, name in enumerate(names)
    }

    def deletion_variants(text):
        return {text, *(text[:pos] + text[pos + 1 :] for pos in range(len(text)))}

    group_by_key = {key: frozenset([key]) for key in customers}
    for (left_key, (name, email)), (
        right_key,
        (other_name, other_email),
    ) in combinations(customers.items(), 2):
        if deletion_variants(name) & deletion_variants(
            other_name
        ) and deletion_variants(email) & deletion_variants(other_email):
            merged_group = group_by_key[left_key] | group_by_key[right_key]
            group_by_key.update(dict.fromkeys(merged_group, merged_group))
    expected = {group for group in group_by_key.values() if len(group) > 1}
    assert (
        len(expected) > 10
        and get_matched_groups(spark, tmp_path, customers) == expected
    )
