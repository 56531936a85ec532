"""Tests for entity resolution of organisation names. The names and misspellings are synthetic."""

import random
import string

import pytest

from sectorpulse.models.queries import actor_name_resolution, top_resolved_actors
from tests.builders import event, write_dataset
from tests.compare import collect_rows, run_sql


def write_actor_dataset(folder, event_counts: dict[str | None, int]) -> str:
    names = [name for name, count in event_counts.items() for _ in range(count)]
    return write_dataset(
        folder,
        news_events=[event(str(i), actor1name=name) for i, name in enumerate(names)],
    )


def generate_single_edits(name: str) -> set[str]:
    """Return all variants with one deletion, adjacent transposition, or substitution or insertion of a Z."""
    splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    edits = (
        lambda s: s[1:],
        lambda s: s[1::-1] + s[2:],
        lambda s: "Z" + s[1:],
        lambda s: "Z" + s,
    )
    return {prefix + edit(suffix) for prefix, suffix in splits for edit in edits} - {
        name
    }


@pytest.mark.usefixtures("as_if_large")
def test_resolves_all_single_edit_typos(spark, tmp_path):
    rng = random.Random(4)
    names = [
        "".join(rng.choices(string.ascii_uppercase[:-1], k=length))
        for length in (7, 9, 12, 20, 70)
    ]
    expected = {
        variant: name
        for name in names
        for variant in (name, *generate_single_edits(name))
    }
    resolved_df = actor_name_resolution(
        spark,
        write_actor_dataset(
            tmp_path, dict.fromkeys(expected, 1) | dict.fromkeys(names, 10)
        ),
    )
    assert {
        row["name"]: row["canonical_name"] for row in collect_rows(resolved_df)
    } == expected


def test_distinct_organisations_with_similar_names_are_not_merged(spark, tmp_path):
    distinct_org_counts = {
        "FBI": 20,
        "FDI": 1,
        "SCHOOL DISTRICT 1": 20,
        "SCHOOL DISTRICT 2": 1,
        "DALTON BANK": 9,
        "WALTON BANK": 8,
    }
    variant_counts = {
        "HARBOUR BANK": 20,
        "The Hárbour  Bank, Inc.": 3,
        "HARBOR BANK": 2,
    }
    data_dir = write_actor_dataset(
        tmp_path, distinct_org_counts | variant_counts | {None: 1, " ": 1}
    )
    resolved_rows = collect_rows(actor_name_resolution(spark, data_dir))
    assert {
        row["name"]: (row["canonical_name"], row["match"]) for row in resolved_rows
    } == {
        **{
            name: (name, "canonical") for name in [*distinct_org_counts, "HARBOUR BANK"]
        },
        "The Hárbour  Bank, Inc.": ("HARBOUR BANK", "format"),
        "HARBOR BANK": ("HARBOUR BANK", "spelling"),
    }
    (top_actor,) = collect_rows(top_resolved_actors(spark, data_dir, count=1))
    assert (top_actor["actor"], top_actor["events"]) == ("HARBOUR BANK", 25)


@pytest.mark.parametrize("scale", [1, 10])
def test_short_names_resolve_consistently_across_data_volumes(spark, tmp_path, scale):
    distinct_org_counts = {
        "FACEBOOK": 50,
        "WALMART": 20,
        "NASA": 90,
        "FBI": 50,
        "FDI": 1,
        "DALTON BANK": 2,
        "WALTON BANK": 2,
    }
    typos = {"FACEBOK": "FACEBOOK", "WALMRAT": "WALMART", "NSAA": "NASA"}
    event_counts = {
        name: scale * count
        for name, count in (distinct_org_counts | dict.fromkeys(typos, 1)).items()
    }
    resolved_rows = collect_rows(
        actor_name_resolution(spark, write_actor_dataset(tmp_path, event_counts))
    )
    assert {
        row["name"]: row["canonical_name"]
        for row in resolved_rows
        if row["match"] != "canonical"
    } == typos


def test_similar_names_in_different_sectors_are_not_merged(spark, tmp_path):
    events = [event(str(i), actor1name="MARLOW") for i in range(20)]
    events += [
        event("a", actor1name="MARLOE"),
        event("b", actor1name="HARLOW", actor1type1code="GOV"),
    ]
    resolved_rows = collect_rows(
        actor_name_resolution(spark, write_dataset(tmp_path, news_events=events))
    )
    assert [row["name"] for row in resolved_rows if row["match"] != "canonical"] == [
        "MARLOE"
    ]


def test_each_spelling_maps_to_exactly_one_canonical_name(spark, messy_data):
    resolved_rows = collect_rows(actor_name_resolution(spark, messy_data))
    source_rows = run_sql(
        messy_data,
        "SELECT DISTINCT unnest([actor1name, actor2name]) AS name FROM news_events",
    )
    assert sorted(row["name"] for row in resolved_rows) == sorted(
        row["name"] for row in source_rows if (row["name"] or "").strip(" ")
    )
    assert {row["canonical_name"] for row in resolved_rows} == {
        row["name"] for row in resolved_rows if row["match"] == "canonical"
    }
