"""Tests for entity resolution of party records. Names and contact details are synthetic."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyvault.operators import matching
from tallyvault.operators.golden import build_golden_records
from tallyvault.operators.linkage import master_rows
from tallyvault.operators.matching import propose_masters
from tallyvault.plans import master_data
from tallyvault.plans.defaults import RUN_TIME
from tallyvault.plans.inputs import read_contacts, read_master_data
from tallyvault.sources.stored import SnapshotTable
from tests.build import OPEN_END_DATE, parse_date, write_tables
from tests.compare import assert_same_rows


def test_proposed_masters_match_held_out_links_without_label_leakage(
    spark, medium_source
):
    mdm = read_master_data(spark, medium_source, RUN_TIME)
    links = set(mdm.links().collect())
    held_out_df = master_data.master_match_model(spark, medium_source).filter(
        "row_role = 'test'"
    )
    proposals = held_out_df.select("counterparty_rk", "proposed_rk").collect()
    assert len(proposals) >= 300
    assert sum(proposal in links for proposal in proposals) >= 0.85 * len(proposals)

    is_held_out = col("counterparty_rk").isin([party for party, _ in proposals])
    arbitrary_master_key = master_rows(mdm.parties, RUN_TIME).first().counterparty_rk
    corrupted_master_key = when(is_held_out, arbitrary_master_key).otherwise(
        col("uniq_counterparty_rk")
    )
    corrupted_bridge_df = mdm.bridge.withColumn(
        "uniq_counterparty_rk", corrupted_master_key
    )
    rerun_df = propose_masters(
        replace(mdm, bridge=corrupted_bridge_df), read_contacts(spark, medium_source)
    )
    assert_same_rows(
        rerun_df.filter("row_role = 'test'").select("counterparty_rk", "proposed_rk"),
        proposals,
    )


def test_match_scores_are_independent_of_key_order(spark, small_source, monkeypatch):
    monkeypatch.setattr(matching, "SMALL_BLOCK", 2)
    mdm = read_master_data(spark, small_source, RUN_TIME)
    contacts_df = read_contacts(spark, small_source)

    def reverse_key_order(df):
        return df.withColumns(
            {name: 10**12 - col(name) for name in df.columns if name.endswith("_rk")}
        )

    reversed_mdm = replace(
        mdm,
        parties=reverse_key_order(mdm.parties),
        bridge=reverse_key_order(mdm.bridge),
    )
    proposal_dfs = propose_masters(mdm, contacts_df), reverse_key_order(
        propose_masters(reversed_mdm, reverse_key_order(contacts_df))
    )
    scores_before, scores_after = (
        dict(df.select("counterparty_rk", "match_score").collect())
        for df in proposal_dfs
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-6)


@pytest.mark.parametrize("small_block", [2, 10**9])
def test_matches_old_masters_on_shared_blocking_keys(
    spark, tmp_path, monkeypatch, small_block
):
    monkeypatch.setattr(matching, "SMALL_BLOCK", small_block)
    master_start = parse_date("2012-01-01")
    party_start = parse_date("2024-12-01")
    audit = ("etl", False, RUN_TIME)
    # Synthetic names. A surname typo leaves each party with one matching blocking key, shared by four masters.
    name_parts = (
        ["Zorvant", "Quillmer", "Wystrupp", "Yablenko"],
        ["Leyn", "Abel", "Dara"],
        ["Mikor", "Ostrel"],
    )
    masters = dict(enumerate(product(*name_parts), 1))
    links = {100 * master + offset: master for master in masters for offset in range(5)}
    source = write_tables(
        tmp_path,
        counterparty=[
            *(
                (key, " ".join(name), 1, master_start, OPEN_END_DATE, *audit, "MDMP")
                for key, name in masters.items()
            ),
            *(
                (
                    key,
                    "{}a {} {}".format(*masters[links[key]]),
                    1,
                    party_start,
                    OPEN_END_DATE,
                    *audit,
                    "WAYN",
                )
                for key in links
            ),
        ],
        counterparty_x_uniq_counterparty=[
            (*link, party_start, OPEN_END_DATE) for link in links.items()
        ],
    )
    proposals_df = master_data.master_match_model(spark, source).select(
        "counterparty_rk", "proposed_rk"
    )
    assert dict(proposals_df.collect()) == {100 * master: master for master in masters}


def test_candidate_search_matches_exhaustive_scoring(spark, small_source, monkeypatch):
    # Use fixed weights, some adversarial, so the top-scoring master is often not among the likely candidates.
    margin = "name - pair + 2 * contact - name_and_contact + hash(edits) % 7 / 4 + hash(master_lead) % 5 / 4"
    score = expr(f"1 / (1 + exp(-({margin})))")
    monkeypatch.setattr(
        matching, "fit_probability", lambda *_: lambda df: df.withColumn("score", score)
    )
    monkeypatch.setattr(matching, "TILE", 4)
    monkeypatch.setattr(matching, "SMALL_BLOCK", 10**9)
    exhaustive_proposals = master_data.master_match_model(spark, small_source).collect()
    monkeypatch.setattr(matching, "SMALL_BLOCK", 2)
    assert_same_rows(
        master_data.master_match_model(spark, small_source), exhaustive_proposals
    )


@pytest.mark.parametrize(
    ("leaders", "by_edits"), [(1, "IF(edits = '-1', 9, 0)"), (8, "hash(edits) % 7 / 4")]
)
def test_large_block_search_matches_exhaustive_scoring(
    spark, tmp_path, monkeypatch, leaders, by_edits
):
    # A small alphabet makes many synthetic names similar. Every party has one of three shared phone numbers.
    rng = Random(leaders)
    audit = ("etl", False, RUN_TIME)
    parties = []
    contacts = []
    for key in range(500):
        name = "k" + "".join(
            rng.choices(["a", "b", "c", "д", " ab"], k=rng.randrange(14))
        )
        name = {0: None, 1: ""}.get(key % 23, name)
        start_date = parse_date("2012-01-01") + timedelta(rng.randrange(4 ** (key % 7)))
        system = ("MDMP", "WAYN")[key % 2]
        parties.append((key, name, 1, start_date, OPEN_END_DATE, *audit, system))
        for number in (rng.randrange(3), rng.randrange(60)):
            contacts.append(
                (
                    key,
                    start_date,
                    OPEN_END_DATE,
                    "HomePhone",
                    f"+9992{number:09d}",
                    True,
                    "GOOD",
                    system,
                    RUN_TIME,
                )
            )
    source = write_tables(tmp_path, counterparty=parties, counterparty_contact=contacts)
    score = expr(
        f"1 / (1 + exp(-(name - contact + {by_edits} + hash(master_lead) % 11 / 4)))"
    )
    monkeypatch.setattr(
        matching, "fit_probability", lambda *_: lambda df: df.withColumn("score", score)
    )
    monkeypatch.setattr(matching, "SMALL_BLOCK", 10**9)
    exhaustive_proposals = master_data.master_match_model(spark, source).collect()
    for name, value in {"SMALL_BLOCK": 2, "CROWD": 2, "LEADERS": leaders}.items():
        monkeypatch.setattr(matching, name, value)
    assert_same_rows(
        master_data.master_match_model(spark, source), exhaustive_proposals
    )


def test_proposals_are_well_formed_for_edge_case_data(spark, awkward_source, hot_keys):
    proposals = master_data.master_match_model(spark, awkward_source).collect()
    assert len({row.counterparty_rk for row in proposals}) == len(proposals) > 0
    assert all(
        (
            row.match_score is None
            if row.proposed_rk is None
            else 0 <= row.match_score <= 1
        )
        for row in proposals
    )


def group_masters_by_person(person_by_party, links):
    masters_by_person = defaultdict(set)
    for party, master in links:
        masters_by_person[person_by_party[party]].add(master)
    return masters_by_person.values()


def test_clustering_recovers_withheld_bridge_links(spark, medium_source):
    mdm = read_master_data(spark, medium_source, RUN_TIME)
    golden_df, members_df = build_golden_records(
        replace(mdm, bridge=mdm.bridge.limit(0)), read_contacts(spark, medium_source)
    )
    person_by_party = dict(members_df.select("counterparty_rk", "golden_rk").collect())
    links = [
        link
        for link in mdm.links().collect()
        if all(key in person_by_party for key in link)
    ]
    assert sum(
        person_by_party[party] == person_by_party[master] for party, master in links
    ) >= 0.7 * len(links)
    overmerged_clusters = [
        masters
        for masters in group_masters_by_person(person_by_party, links)
        if len(masters) > 1
    ]
    assert len(overmerged_clusters) <= 0.1 * len(set(person_by_party.values()))
    assert golden_df.agg(F.sum("records")).first()[0] == len(person_by_party)
    assert (
        len(person_by_party) == mdm.parties.select("counterparty_rk").distinct().count()
    )


def test_does_not_merge_household_members_namesakes_or_walk_in_placeholders(
    spark, tmp_path, target
):
    start_date = parse_date("2020-01-01")
    audit = ("etl", False, RUN_TIME)
    parties = [
        (1, "LEYN MIKOR  ZORVANT", "WAYN", "+999 (200) 111-2233"),
        (2, "Zorvant Leyn Mikor", "MDMP", "+9992001112233"),
        (3, "Zorvnat Leyn Mikor", "RTLL", "+9992007654321"),
        (4, "Zorvant Tavi Belor", "MDMP", "+9992001112233"),
        (5, "Zorvant Leyn Mikor", "MDMP", "+9992009998877"),
        (6, "Hessil Dorn", "CFTB", None),
        (7, "Walk-in customer", "MDMP", None),
    ]
    source = write_tables(
        tmp_path / "source",
        counterparty=[
            (key, name, 1, start_date, OPEN_END_DATE, *audit, system)
            for key, name, system, _ in parties
        ],
        dict_counterparty_type=[(1, "Person", "WAYN", *audit)],
        counterparty_contact=[
            *(
                (
                    key,
                    start_date,
                    OPEN_END_DATE,
                    "HomePhone",
                    phone,
                    True,
                    "GOOD",
                    src,
                    RUN_TIME,
                )
                for key, _, src, phone in parties
            ),
            (
                3,
                start_date,
                OPEN_END_DATE,
                "Email",
                "Leyn@post.invalid",
                False,
                None,
                "RTLL",
                RUN_TIME,
            ),
        ],
        counterparty_x_uniq_counterparty=[
            (3, 2, start_date, OPEN_END_DATE),
            (6, 7, start_date, OPEN_END_DATE),
        ],
    )
    golden_df = master_data.golden_party_records(spark, source, target)
    members_df = (
        SnapshotTable(spark, f"{target}/golden_party_members")
        .read()
        .select("counterparty_rk", "golden_rk")
    )
    assert dict(members_df.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}
    expected_merged_row = (
        1,
        "Zorvant Leyn Mikor",
        "person",
        True,
        3,
        "9992001112233",
        "leyn@post.invalid",
        None,
    )
    assert_same_rows(golden_df.filter("records > 1"), [expected_merged_row])


def test_cluster_pairs_match_ground_truth(spark, tmp_path):
    start_date = parse_date("2020-01-01")
    audit = ("etl", False, RUN_TIME)
    home_phone = "+9992001112233"
    office_phone = "+9992004445566"
    placeholder_phone = "+9990000000000"
    persons = [
        [
            ("Zorvant Leyn Mikor", "MDMP", home_phone),
            ("Zorvant Lein Mikor", "WAYN", home_phone),
        ],
        [
            ("Zorvant Tavi Mikor", "MDMP", home_phone),
            ("Tavi Mikor Zorvant", "RTLL", home_phone),
        ],
        [("Hessil Dorn Belor", "MDMP", None)],
        [("Quarn Dorn Belor", "WAYN", None)],
        [
            ("Ostrel Vika Danor", "MDMP", office_phone),
            ("Ostrel Vika Danor", "MDMP", office_phone),
            ("Ostrel Vika", "CFTB", office_phone),
        ],
        *(
            [(f"Clerk{letter * 3} Staff{letter * 3}", "MDMP", office_phone)]
            for letter in "abcdefghijkl"
        ),
        [("Pell Arun Sivor", "MDMP", placeholder_phone)],
        [("Pell Arun Sivor", "MDMP", placeholder_phone)],
    ]
    records = list(
        enumerate(
            (person, *record)
            for person, person_records in enumerate(persons)
            for record in person_records
        )
    )
    source = write_tables(
        tmp_path,
        counterparty=[
            (key, name, 1, start_date, OPEN_END_DATE, *audit, system)
            for key, (_, name, system, _) in records
        ],
        counterparty_contact=[
            (
                key,
                start_date,
                OPEN_END_DATE,
                "HomePhone",
                phone,
                True,
                "GOOD",
                system,
                RUN_TIME,
            )
            for key, (*_, system, phone) in records
        ],
    )

    def get_matched_pairs(person_by_party):
        return {
            pair
            for pair in combinations(sorted(person_by_party), 2)
            if person_by_party[pair[0]] == person_by_party[pair[1]]
        }

    members_df = master_data.golden_party_members(spark, source)
    actual_pairs = get_matched_pairs(
        dict(members_df.select("counterparty_rk", "golden_rk").collect())
    )
    expected_pairs = get_matched_pairs({key: person for key, (person, *_) in records})
    assert not actual_pairs - expected_pairs, "different people were merged"
    assert not expected_pairs - actual_pairs, "a person was split"


def test_matches_name_typos_within_household_regardless_of_sort_position(
    spark, tmp_path, either_way
):
    start_date = parse_date("2020-01-01")
    audit = ("etl", False, RUN_TIME)
    # A synthetic household sharing one phone number. Each list holds the spellings of one person's first name.
    name_variants = [
        ["Abel"],
        ["Dara", "Daria"],
        ["Fenn", "Fenn", "Fnen"],
        ["Gil", "Gil Gil"],
        ["Ia"],
        ["Io"],
    ]
    name_variants += [["Lein", "Leyn", "Leyna"], ["Tavi"]]
    records = list(
        enumerate(
            (person, name)
            for person, names in enumerate(name_variants)
            for name in names
        )
    )
    source = write_tables(
        tmp_path,
        counterparty=[
            (key, f"Zorvant {name} Mikor", 1, start_date, OPEN_END_DATE, *audit, "MDMP")
            for key, (_, name) in records
        ],
        counterparty_contact=[
            (
                key,
                start_date,
                OPEN_END_DATE,
                "HomePhone",
                "+9992001112233",
                True,
                "GOOD",
                "MDMP",
                RUN_TIME,
            )
            for key, _ in records
        ],
    )
    min_key_by_person = {person: key for key, (person, _) in reversed(records)}
    members_df = master_data.golden_party_members(spark, source).select(
        "counterparty_rk", "golden_rk"
    )
    assert dict(members_df.collect()) == {
        key: min_key_by_person[person] for key, (person, _) in records
    }
