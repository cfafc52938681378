"""Test fuzzy name matching against brute-force pairwise comparison. All names are fictitious."""

import re
from datetime import datetime
from functools import cache
from random import Random

import pytest

from tallywick.operators import spelling
from tallywick.operators.joins import lookup
from tallywick.operators.skew import MIN_SLICE_ROWS
from tallywick.plans.engagement.names import match_similar_names
from tallywick.session import session_settings
from tallywick.sizing import estimated_bytes
from tallywick.sources.scratch import materialize
from tests.comparison import physical_plan
from tests.made_up_tables import write_tables


@cache
def edit_distance(one, other):
    row = range(len(other) + 1)
    for i, char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
    return row[-1]


def add_typos(rng, name):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(name) + 1)
        inserted = rng.choice(["", "", "a", "É", " ", "😀"])
        name = name[:position] + inserted + name[position + rng.randrange(2) :]
    return name


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_finds_all_matches_regardless_of_edit_position(spark, tmp_path, max_distance):
    rng = Random(max_distance)
    base_names = [
        "",
        "Jo",
        "Ann",
        "Mirabel",
        "aaaaaaaa",
        "Tor Velasquint",
        "abcdefghij" * 4,
    ]
    names = [None, *(add_typos(rng, rng.choice(base_names)) for _ in range(250))]
    keys = {
        member_id: key
        for member_id, name in enumerate(names)
        if (key := (name or "").strip(" ").lower())
    }
    expected = []
    for member_id in range(len(names)):
        other_ids = keys.keys() - {member_id} if member_id in keys else ()
        distances = [
            (edit_distance(keys[member_id], keys[other_id]), other_id)
            for other_id in other_ids
        ]
        matches = [pair for pair in distances if pair[0] <= max_distance]
        expected.append(
            (member_id, len(matches), *min(matches, default=(None, None))[::-1])
        )

    members = [
        {
            "member_id": member_id,
            "full_name": name,
            "signed_up_at": datetime(2025, 1, 1),
        }
        for member_id, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, {"members": members})
    actual = match_similar_names(spark, data_dir, max_distance=max_distance)
    assert sorted(actual.collect()) == expected


def test_exploded_keys_of_small_name_table_are_not_broadcast(spark, monkeypatch):
    plans = []

    def lookup_spy(*args):
        joined = lookup(*args)
        plans.append(physical_plan(joined))
        return joined

    monkeypatch.setattr(spelling, "lookup", lookup_spy)
    names = materialize(spark.range(2000).selectExpr("left(md5(string(id)), 12)"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": str(3 * estimated_bytes(names))}
    with session_settings(spark, settings):
        assert spelling.similar_pairs(names, 2).isEmpty()
    assert plans and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_keys_are_shuffled_only_for_skewed_anchor(spark, monkeypatch, is_crowded):
    rng = Random(0)
    base_names = [rng.randbytes(6).hex() for _ in range(60)]
    names = {add_typos(rng, base_name) for base_name in base_names for _ in range(2)}
    names |= {
        f"Tor Velasquint {base_name[:4]}" for base_name in base_names * is_crowded
    }
    shuffle_keys = []

    def lookup_spy(*args):
        joined = lookup(*args)
        keys = re.findall(
            r"hashpartitioning\((\w+).*ENSURE_REQUIREMENTS", physical_plan(joined)
        )
        shuffle_keys.append(keys)
        return joined

    monkeypatch.setattr(spelling, "lookup", lookup_spy)
    settings = {
        MIN_SLICE_ROWS: "16",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        actual = spelling.similar_pairs(
            spark.createDataFrame(sorted(names), "string"), 2
        ).collect()
    all_pairs = (
        (left, right, edit_distance(left, right)) for left in names for right in names
    )
    assert sorted(actual) == sorted(pair for pair in all_pairs if 0 < pair[2] <= 2)
    assert shuffle_keys == [["parts", "parts"]] * is_crowded + [["anchor"]]


@pytest.mark.usefixtures("either_scale")
def test_blank_names_and_duplicate_members(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "  "),
        (4, "Ann"),
        (4, "Ann"),
        (5, "an"),
        (6, "A"),
        (1, None),
    ]
    members = spark.createDataFrame(rows, "member_id bigint, full_name string")
    members.write.parquet(f"{tmp_path}/members.parquet")
    unmatched = [(member_id, 0, None, None) for member_id in (1, 1, 2, 3)]
    matched = [(4, 3, 4, 0), (4, 3, 4, 0), (5, 3, 4, 1), (6, 3, 5, 1)]
    assert (
        sorted(match_similar_names(spark, str(tmp_path)).collect())
        == unmatched + matched
    )


def test_multiple_passes_return_each_pair_once(spark, monkeypatch):
    rng = Random(0)
    names = sorted(
        {add_typos(rng, rng.choice(["Jo", "Tor Velasquint"])) for _ in range(80)}
    )
    monkeypatch.setattr(spelling, "_KEYS_PER_PASS", 40 * len(names))
    all_pairs = (
        (left, right, edit_distance(left, right)) for left in names for right in names
    )
    actual = spelling.similar_pairs(spark.createDataFrame(names, "string"), 2)
    assert sorted(actual.collect()) == [pair for pair in all_pairs if 0 < pair[2] <= 2]


def test_no_members(spark, empty_tables):
    assert match_similar_names(spark, empty_tables).isEmpty()
