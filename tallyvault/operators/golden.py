"""Entity resolution: cluster party records across source systems and apply survivorship to build golden records."""

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from tallyvault.functions.columns import exprs, map_code_to_value
from tallyvault.functions.text import quality_flag
from tallyvault.operators.clues import (
    PARTY,
    PLACEHOLDER_PATTERN,
    normalize_contacts,
    name_blocking_keys,
    names_match_sql,
    normalize_names,
)
from tallyvault.operators.graph import connected_components
from tallyvault.operators.masters import MasterData
from tallyvault.operators.skew import (
    HotKeys,
    dictionary_join,
    repartition_by_row_count,
    key_hash_sql,
    lookup_join,
    prefilter_by_keys,
    semi_join,
)
from tallyvault.operators.survivorship import SOURCE_POINTS, TYPE_POINTS
from tallyvault.operators.versions import START, deduplicate_by_precedence, is_valid_at
from tallyvault.sources.folders import materialize

# Maps each contact column of a golden record to the contact kind that populates it.
SURVIVING_CONTACTS = {
    "phone": "phone",
    "email": "Email",
    "postal_address": "PostalAddress",
}

CLUES_PER_TASK = 500_000


def build_golden_records(
    master_data: MasterData, contacts: DataFrame, placeholders: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the golden records and a crosswalk from party record to ``golden_rk``, its cluster's minimum key.

    Records match if their full names differ by at most one data entry error and there is supporting evidence:
    a shared name blocking key that is unique within each source system, a shared contact value, or a bridge
    table link. This avoids merging members of a household, or the parties linked to the walk-in customer.
    A contact is not evidence if its normalized value looks like a placeholder or is listed in ``placeholders``.
    """
    records = materialize(_get_latest_records(master_data), compact=True)
    values = materialize(
        _rank_contact_values(contacts, master_data.as_of, placeholders), compact=True
    )
    clusters = connected_components(
        _build_match_edges(records, values, master_data.links())
    ).withColumnRenamed("node", PARTY)
    members = records.drop("words", "letters", "pairs").join(clusters, PARTY, "left")
    members = members.withColumn("golden_rk", coalesce("component", PARTY)).drop(
        "component"
    )
    members = materialize(members, compact=True)
    return _apply_survivorship(members, values), members.select(
        PARTY, "src_cd", "counterparty_name", "golden_rk"
    )


def _get_latest_records(master_data: MasterData) -> DataFrame:
    """Return each record's latest version. ``merit`` ranks by live status, then source priority, then recency."""
    type_key = ["counterparty_type_cd", "src_cd"]
    labels = master_data.types.groupBy(*type_key).agg(
        expr("max(lower(counterparty_type_desc)) AS party_type")
    )
    is_live = (is_valid_at(master_data.as_of) & ~col("deleted_flg")).alias("is_live")
    priority = struct(
        is_live, map_code_to_value("src_cd", SOURCE_POINTS), START, -col(PARTY)
    ).alias("merit")
    latest = dictionary_join(
        deduplicate_by_precedence(master_data.parties, [PARTY]), labels, type_key
    )
    return normalize_names(
        latest.select(PARTY, "src_cd", "counterparty_name", "party_type", priority)
    )


def _rank_contact_values(
    contacts: DataFrame, as_of: date | datetime, placeholders: Collection[str]
) -> DataFrame:
    """Return normalized contact values, with ``is_personal`` false for placeholders.

    ``merit`` ranks current values above expired ones, then by trust, quality, source and type priority, and recency.
    """
    priority = struct(
        is_valid_at(as_of),
        "trust_system_flg",
        quality_flag("contact_quality_code", "^GOOD"),
        map_code_to_value("src_cd", SOURCE_POINTS)
        + map_code_to_value("contact_type_cd", TYPE_POINTS),
        START,
    )
    is_personal = ~col("value").rlike(PLACEHOLDER_PATTERN) & ~col("value").isin(
        *placeholders
    )
    values = normalize_contacts(contacts)
    return values.select(
        PARTY,
        "kind",
        "value",
        is_personal.alias("is_personal"),
        priority.alias("merit"),
    )


def _build_match_edges(
    records: DataFrame, values: DataFrame, links: DataFrame
) -> DataFrame:
    """Build edges between records whose names match and that are linked or share a block.

    A block (``proof``) is defined by a name blocking key, alone or combined with a contact. A record belongs to
    many blocks, so block rows carry only its key (``node``) and a hash of its words (``spelling``). Records with
    the same spelling are connected to the one with the minimum key, and only that one is compared further.
    """
    parties = records.filter("words != ''").withColumn("spelling", xxhash64("words"))
    by_name = materialize(_match_unique_names(parties))
    exact_edges, by_contact = _match_shared_contacts(parties, values)
    name_only = by_name.filter("node = least AND is_varied").selectExpr(
        "proof", "spelling", "node", "false AS has_contact"
    )
    spellings = materialize(
        name_only.union(by_contact.withColumn("has_contact", lit(True)))
    )
    pairs = _build_candidate_pairs(spellings, parties).union(
        links.withColumn("allow_missing", lit(True))
    )
    return (
        _filter_matching_pairs(pairs, parties)
        .union(exact_edges)
        .union(by_name.select("node", "least"))
    )


def _aggregate_by_key(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``key`` so that a chain of aggregations within that key needs only one shuffle.

    Rows with hot keys are not repartitioned, so the first aggregation reduces them map-side before they are shuffled.
    """
    hot_keys = HotKeys.find(df.select(key))
    is_hot = hot_keys.contain(key_hash_sql([key])) if hot_keys else lit(False)
    repartitioned = repartition_by_row_count(
        df.filter(~is_hot), [key], df.count(), CLUES_PER_TASK
    )
    return aggregate(repartitioned).union(aggregate(df.filter(is_hot)))


def _match_unique_names(parties: DataFrame) -> DataFrame:
    """Return the records that share a name blocking key held by at most one record per source system.

    Keys with the same members form one block (``proof``). ``least`` is the block's minimum record key per spelling.
    """

    def find_unique_blocks(blocking_keys: DataFrame) -> DataFrame:
        return (
            blocking_keys.groupBy("clue", "src_cd")
            .agg(
                *exprs(
                    "count(*) AS bearers",
                    "min(spelling) AS spelling",
                    f"min({PARTY}) AS node",
                )
            )
            .groupBy("clue")
            .agg(
                *exprs(
                    "max(bearers) AS most",
                    "sort_array(collect_list(struct(spelling, node))) AS members",
                )
            )
            .filter("most = 1 AND size(members) > 1")
        )

    blocks = _aggregate_by_key(
        name_blocking_keys(parties, "src_cd", "spelling").drop("kind"),
        "clue",
        find_unique_blocks,
    )
    members = (
        blocks.select("members").distinct().selectExpr("members", "inline(members)")
    )
    return members.selectExpr(
        "xxhash64(members) AS proof",
        "spelling",
        "node",
        "array_min(filter(members, member -> member.spelling = spelling).node) AS least",
        "array_min(members.spelling) != array_max(members.spelling) AS is_varied",
    )


def _match_shared_contacts(
    parties: DataFrame, values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return edges between records with the same contact and spelling, and one record per block and spelling.

    Only contacts shared by several spellings are combined with their owners' name blocking keys to form blocks.
    """
    hot_keys = HotKeys.find(
        values.select(PARTY), values.filter("is_personal").select(xxhash64("value"))
    )
    personal = (
        values.filter("is_personal")
        .selectExpr(PARTY, "xxhash64(value) AS contact")
        .distinct()
    )
    joined = materialize(
        lookup_join(
            personal, parties.select(PARTY, "spelling"), [PARTY], "inner", hot=hot_keys
        )
    )
    match_keys = joined.selectExpr(PARTY, "xxhash64(contact, spelling) AS likeness")
    groups = match_keys.groupBy("likeness").agg(
        *exprs(f"min({PARTY}) AS least", "count(*) AS holders")
    )
    exact_edges = lookup_join(
        match_keys, groups.filter("holders > 1"), ["likeness"], "inner"
    ).select(PARTY, "least")

    contacts = joined.groupBy("contact").agg(
        expr("min(spelling) != max(spelling) AS is_varied")
    )
    shared = lookup_join(
        joined.drop("spelling"),
        contacts.filter("is_varied"),
        ["contact"],
        "left_semi",
        hot=hot_keys,
    )
    shared = materialize(shared)
    owners = prefilter_by_keys(parties, shared, [PARTY])
    name_keys = name_blocking_keys(
        lookup_join(shared, owners, [PARTY], "inner", hot=hot_keys),
        "contact",
        "spelling",
    )
    blocks = name_keys.groupBy(expr("xxhash64(clue, contact) AS proof"), "spelling")
    return exact_edges, blocks.agg(expr(f"min({PARTY}) AS node"))


def _build_candidate_pairs(spellings: DataFrame, parties: DataFrame) -> DataFrame:
    """Build candidate pairs: directly for blocks with two spellings, and via ``_fuzzy_match_keys`` for larger ones.

    A missing word is allowed only with a shared contact and no third spelling, which could belong to a relative.
    """
    blocks = spellings.groupBy("proof", "has_contact").agg(
        *exprs("count(*) AS spellings", "min(node) AS node", "max(node) AS other")
    )
    blocks = materialize(blocks.filter("spellings > 1"))
    ambiguous = materialize(
        semi_join(spellings, blocks.filter("spellings > 2"), ["proof"], sparse=True)
    )
    direct_pairs = blocks.filter("spellings = 2").selectExpr(
        "node", "other", "has_contact AS allow_missing"
    )
    return direct_pairs.union(
        _fuzzy_match_pairs(ambiguous, parties).withColumn("allow_missing", lit(False))
    )


def _fuzzy_match_pairs(spellings: DataFrame, parties: DataFrame) -> DataFrame:
    """Return pairs that connect all spellings in a block (``proof``) that match with no word missing.

    Each spelling is paired with the minimum node for each of its fuzzy match keys. All names that share a key
    match each other, so this yields the same connected components as an all-pairs comparison.
    """
    representatives = spellings.groupBy("spelling").agg(F.min("node").alias(PARTY))
    keys = materialize(
        _fuzzy_match_keys(semi_join(parties, representatives, [PARTY], sparse=True))
    )
    shared_keys = keys.join(
        keys.groupBy("slip").count().filter("count > 1"), "slip", "left_semi"
    )
    keyed = materialize(
        lookup_join(spellings, shared_keys, ["spelling"], "inner").select(
            "proof", "slip", "node"
        )
    )
    min_nodes = keyed.groupBy("proof", "slip").agg(expr("min(node) AS least"))
    return (
        keyed.join(min_nodes, ["proof", "slip"])
        .filter("node != least")
        .select("least", "node")
    )


def _fuzzy_match_keys(spellings: DataFrame) -> DataFrame:
    """Generate hash keys (``slip``) such that two spellings share one if and only if they match with no word missing.

    The keys cover a name's letters, its word set, and that set with a wildcard in one word, either replacing a
    letter or inserted next to one. At least two letters of the word must remain, since initials must match exactly.
    """
    tokens = spellings.selectExpr(
        "spelling", "letters", "array_distinct(split(words, ' ')) AS parts"
    )
    edits = (
        tokens.selectExpr("spelling", "parts", "explode(parts) AS word")
        .selectExpr("spelling", "word", "xxhash64(array_remove(parts, word)) AS rest")
        .selectExpr("*", "explode(sequence(0, length(word))) AS place")
        .selectExpr("*", "explode(array(0, 1)) AS width")
        .filter("place + width <= length(word) AND length(word) - width >= 2")
        .selectExpr(
            "spelling",
            "xxhash64(rest, left(word, place), substr(word, place + width + 1))",
        )
    )
    return tokens.selectExpr(
        "spelling", "explode(array(letters, xxhash64(size(parts), parts))) AS slip"
    ).union(edits)


def _filter_matching_pairs(pairs: DataFrame, parties: DataFrame) -> DataFrame:
    """Deduplicate the (``node``, ``other``) pairs and keep those whose full names match.

    Most pairs have the same ``letters`` hash, so ``words`` is joined in only for the rest.
    """
    pairs = materialize(
        pairs.groupBy("node", "other").agg(
            expr("bool_or(allow_missing) AS allow_missing")
        )
    )
    hot_keys = HotKeys.find_in(pairs, ["node"], ["other"])

    def join_both_sides(df: DataFrame, names: DataFrame, column: str) -> DataFrame:
        for key in ("node", "other"):
            df = lookup_join(
                df,
                names.select(PARTY, column).toDF(key, f"{key}_{column}"),
                [key],
                "inner",
                hot=hot_keys,
            )
        return df

    compared = join_both_sides(pairs, parties, "letters")
    compared = materialize(
        compared.selectExpr(*pairs.columns, "node_letters = other_letters AS is_alike")
    )
    unmatched = compared.filter("NOT is_alike")
    lookup_keys = materialize(unmatched.selectExpr(f"stack(2, node, other) AS {PARTY}"))
    with_words = join_both_sides(
        unmatched, prefilter_by_keys(parties, lookup_keys, [PARTY]), "words"
    )
    fuzzy_matches = with_words.filter(
        names_match_sql("node_words", "other_words", "allow_missing")
    )
    return (
        compared.filter("is_alike")
        .select("node", "other")
        .union(fuzzy_matches.select("node", "other"))
    )


def _apply_survivorship(members: DataFrame, values: DataFrame) -> DataFrame:
    """Select the highest-ranked name, party type and contact of each kind for every cluster."""
    entities = members.groupBy("golden_rk").agg(
        *exprs(
            "trim(regexp_replace(max_by(counterparty_name, merit), ' +', ' ')) AS party_name",
            "max_by(party_type, struct(party_type IS NOT NULL, merit)) AS party_type",
            "bool_or(merit.is_live) AS is_live",
            "count(*) AS records",
        )
    )
    best_contacts = (
        f"max(IF(kind = '{kind}', struct(is_personal, merit, value), NULL)).value AS {name}"
        for name, kind in SURVIVING_CONTACTS.items()
    )
    entity_contacts = lookup_join(
        values, members.select(PARTY, "golden_rk"), [PARTY], "inner"
    ).groupBy("golden_rk")
    return entities.join(
        entity_contacts.agg(*exprs(*best_contacts)), "golden_rk", "left"
    )
