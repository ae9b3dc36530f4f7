"""Entity resolution: match source-system parties to masters using a model trained on the bridge table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tallyvault.functions.columns import exprs
from tallyvault.operators.clues import (
    PARTY,
    normalize_contacts,
    name_blocking_keys,
    normalize_names,
)
from tallyvault.operators.learning import HOLDOUT_MODULUS, fit_probability
from tallyvault.operators.linkage import master_rows, source_rows
from tallyvault.operators.masters import CUSTOMER, MasterData
from tallyvault.operators.skew import HotKeys, lookup_join
from tallyvault.operators.versions import START, deduplicate_by_precedence
from tallyvault.sources.folders import materialize

# Names with a greater Levenshtein distance than this are treated as dissimilar.
MAX_NAME_EDIT_DISTANCE = 4

# A match key shared by more masters than this is considered common. The threshold limits the negative training
# examples and selects the search strategy, but never restricts which masters can be proposed.
SMALL_BLOCK = 16

# Masters that share a common match key are spread across tasks in salt buckets of about this size.
TILE = 256

# A match key shared by more than CROWD masters (e.g. a placeholder number) forms an oversized block, which is
# searched by name and by date. The date index keeps the top LEADERS masters per date range. Neither setting affects
# which master is proposed.
CROWD, LEADERS = 1024, 8

MATCH_KEY_TYPES = ("name", "pair", "contact", "name_and_contact")

# Model features for a (party, candidate master) pair. `master_lead` is the signed, log-scale bucket of the number
# of days by which the master predates the party (the "lead bucket").
FEATURES = {
    key_type: f"round(least({key_type}, 3) * 4) / 4" for key_type in MATCH_KEY_TYPES
} | {
    "edits": f"CAST(levenshtein(words, master_words, {MAX_NAME_EDIT_DISTANCE}) AS STRING)",
    "master_lead": "CAST(sign(days_after_master) * ceil(log(4, abs(days_after_master) + 1)) AS STRING)",
}

# Inverse frequency weighting: a match key shared by n masters contributes 1/n to the evidence.
_EVIDENCE_AGG_EXPRS = [
    f"sum(IF(kind = '{key_type}', CAST(1 / holders AS DECIMAL(9, 8)), 0)) AS {key_type}"
    for key_type in MATCH_KEY_TYPES
]


def propose_masters(master_data: MasterData, contacts: DataFrame) -> DataFrame:
    """Propose a master for each unlinked source party and each linked party in the holdout set.

    The remaining linked parties train a model to predict which candidate the bridge would choose. The model
    identifies masters only by ``profile``, a hash of all their attributes, so party keys never affect a score.
    Among indistinguishable masters, the one with the lowest key is proposed.

    The proposal has the highest score of all masters that share a match key with the party, regardless of key
    frequency or master age. Likely candidates are scored first, then all others that could still reach that score.
    """
    records = materialize(_get_current_parties(master_data))
    match_keys = materialize(
        _extract_match_keys(master_data.parties, contacts, records)
    )
    digests = match_keys.groupBy(PARTY).agg(
        *exprs("bit_xor(clue) AS digest", "count(*) AS clues")
    )
    records = materialize(
        records.join(digests, PARTY, "left").withColumn(
            "profile", xxhash64("words", "known_since", "digest")
        )
    )
    masters = records.filter("is_master").selectExpr(
        f"{PARTY} AS master",
        "profile",
        "words AS master_words",
        "known_since AS master_since",
        "clues AS master_clues",
    )
    profiles = materialize(
        masters.groupBy(masters.drop("master").columns).agg(
            *exprs("min(master) AS master", "count(*) AS twins")
        )
    )
    bridge_links = master_data.links().selectExpr(
        PARTY, f"{CUSTOMER} AS master", "true AS is_linked"
    )
    links = lookup_join(
        bridge_links, masters, ["master"], "inner", hot=master_data.hot_keys()
    )
    links = links.select(PARTY, "profile", "is_linked").distinct()
    role_sql = f"IF(is_linked, IF({PARTY} % {HOLDOUT_MODULUS} = 0, 'test', 'train'), 'unlinked') AS row_role"
    sources = records.filter("NOT is_master").join(
        links.drop("profile").distinct(), PARTY, "left"
    )
    sources = materialize(
        sources.selectExpr(
            PARTY, "words", "known_since", "clues", "profile AS own_profile", role_sql
        )
    )

    master_match_keys, key_frequencies = _compute_match_key_frequencies(
        match_keys, profiles
    )
    common_key_sources, common_key_masters = _attach_common_match_keys(
        sources, profiles, key_frequencies
    )

    def build_features(candidates: DataFrame) -> DataFrame:
        return (
            _compare_candidate_pairs(
                materialize(candidates), sources, profiles, key_frequencies
            )
            .withColumn("days_after_master", datediff("known_since", "master_since"))
            .withColumns({name: expr(sql) for name, sql in FEATURES.items()})
            .select(PARTY, "master", "profile", "row_role", *FEATURES)
        )

    is_train = col("row_role") == "train"
    positive_pairs = lookup_join(
        links.join(sources.filter(is_train), PARTY, "left_semi"),
        profiles,
        ["profile"],
        "inner",
    )
    initial_candidates = _generate_blocking_candidates(
        sources, key_frequencies, master_match_keys
    ).union(_find_exact_name_candidates(common_key_sources, common_key_masters))
    pairs = build_features(
        initial_candidates.union(positive_pairs.select(PARTY, "master")).distinct()
    )
    pairs = materialize(
        pairs.join(links, [PARTY, "profile"], "left").withColumn(
            "is_linked", isnotnull("is_linked")
        )
    )
    with_score = fit_probability(pairs.filter(is_train), FEATURES, "is_linked", "score")

    ranking_cols = (PARTY, "score", "profile", "master")
    scored = materialize(with_score(pairs.filter(~is_train)).select(*ranking_cols))
    competing_candidates = _find_competing_candidates(
        _find_unresolved_parties(
            common_key_sources.filter(~is_train), scored, with_score
        ),
        common_key_masters,
    )
    scored = scored.union(
        with_score(build_features(competing_candidates)).select(*ranking_cols)
    )
    best_matches = scored.groupBy(PARTY).agg(
        expr("max(struct(score, profile, master)) AS best")
    )
    proposals = sources.filter(~is_train).join(best_matches, PARTY, "left")
    return proposals.selectExpr(
        PARTY, "row_role", "best.master AS proposed_rk", "best.score AS match_score"
    )


def _get_current_parties(master_data: MasterData) -> DataFrame:
    """Return one row per current master and current source party, with its name and first-seen date."""
    parties = master_data.parties
    masters, sources = (
        deduplicate_by_precedence(
            select_rows(parties, master_data.as_of), [PARTY]
        ).withColumn("is_master", lit(select_rows is master_rows))
        for select_rows in (master_rows, source_rows)
    )
    first_seen_dates = parties.groupBy(PARTY).agg(F.min(START).alias("known_since"))
    current_parties = (
        masters.union(sources)
        .select(PARTY, "is_master", "counterparty_name")
        .join(first_seen_dates, PARTY)
    )
    return normalize_names(current_parties).drop("counterparty_name", "pairs")


def _extract_match_keys(
    parties: DataFrame, contacts: DataFrame, records: DataFrame
) -> DataFrame:
    """Extract match keys from all historical names and contacts, and from each contact paired with the current name."""
    name_keys = name_blocking_keys(
        normalize_names(parties.select(PARTY, "counterparty_name").distinct())
    )
    contact_keys = normalize_contacts(contacts).selectExpr(
        PARTY, "'contact' AS kind", "xxhash64(value) AS clue"
    )
    hot_keys = HotKeys.find(contacts.select(PARTY), parties.select(PARTY))
    current_names = records.select(PARTY, "letters").distinct()
    match_keys = lookup_join(
        name_keys.union(contact_keys).distinct(),
        current_names,
        [PARTY],
        "inner",
        hot=hot_keys,
    )
    composite_key_sql = (
        "IF(kind = 'contact', 'name_and_contact', NULL), xxhash64(clue, letters)"
    )
    stacked = match_keys.selectExpr(
        PARTY, f"stack(2, kind, clue, {composite_key_sql}) AS (kind, clue)"
    )
    return stacked.filter("kind IS NOT NULL").distinct()


def _compute_match_key_frequencies(
    match_keys: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``holders``, the number of masters that have each match key.

    Returns the match keys of the master profiles, and those of all records, limited to keys that some master has.
    """
    hot_keys = HotKeys.find_in(match_keys, [PARTY], ["clue"])
    masters = profiles.select("master", "profile", "twins")
    master_match_keys = lookup_join(
        match_keys.withColumnRenamed(PARTY, "master"),
        masters,
        ["master"],
        "inner",
        hot=hot_keys,
    )
    master_counts = master_match_keys.groupBy("clue").agg(expr("sum(twins) AS holders"))
    master_match_keys = materialize(
        lookup_join(master_match_keys, master_counts, ["clue"], "inner", hot=hot_keys)
    )
    master_counts = master_match_keys.select("clue", "holders").distinct()
    return master_match_keys, materialize(
        lookup_join(match_keys, master_counts, ["clue"], "inner", hot=hot_keys)
    )


def _attach_common_match_keys(
    sources: DataFrame, profiles: DataFrame, key_frequencies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the source parties and profiles with ``common`` match keys; sources also get those keys' total evidence."""
    by_party = key_frequencies.filter(f"holders > {SMALL_BLOCK}").groupBy(PARTY)
    common_keys = materialize(
        by_party.agg(
            *exprs(
                "sort_array(collect_set(struct(clue, holders))) AS common",
                *_EVIDENCE_AGG_EXPRS,
            )
        )
    )
    master_common_keys = common_keys.selectExpr(
        f"{PARTY} AS master", "common AS master_common", "common.clue AS offered"
    )
    return sources.join(
        common_keys.withColumn("sought", col("common.clue")), PARTY
    ), profiles.join(master_common_keys, "master")


def _compare_candidate_pairs(
    candidates: DataFrame,
    sources: DataFrame,
    profiles: DataFrame,
    key_frequencies: DataFrame,
) -> DataFrame:
    """Join each source party to its candidates and aggregate the evidence from their shared match keys.

    Each pair's match keys are looked up from the side that has fewer.
    """
    hot_keys = HotKeys.find_in(candidates, [PARTY], ["master"])
    pairs = lookup_join(candidates, profiles, ["master"], "inner", hot=hot_keys)
    pairs = materialize(lookup_join(pairs, sources, [PARTY], "inner", hot=hot_keys))
    join_sides = pairs.selectExpr(
        PARTY,
        "master",
        f"IF(clues <= master_clues, {PARTY}, master) AS sparser",
        f"IF(clues <= master_clues, master, {PARTY}) AS richer",
    )
    probe_keys = lookup_join(
        join_sides,
        key_frequencies.withColumnRenamed(PARTY, "sparser"),
        ["sparser"],
        "inner",
        hot=hot_keys,
    )
    shared_keys = probe_keys.join(
        key_frequencies.withColumnRenamed(PARTY, "richer"),
        ["richer", "clue"],
        "left_semi",
    )
    return pairs.join(
        shared_keys.groupBy(PARTY, "master").agg(*exprs(*_EVIDENCE_AGG_EXPRS)),
        [PARTY, "master"],
    )


def _generate_blocking_candidates(
    sources: DataFrame, key_frequencies: DataFrame, master_match_keys: DataFrame
) -> DataFrame:
    """Pair each source party with all masters sharing a rare match key and a hash sample of those sharing a common one.

    The sample has about one master per key and gives the model examples of coincidental matches.
    """
    block_sql = f"IF(holders > {SMALL_BLOCK}, xxhash64(clue, pmod(xxhash64(clue, profile), holders)), clue) AS block"
    source_match_keys = lookup_join(
        key_frequencies,
        sources.selectExpr(PARTY, "own_profile AS profile"),
        [PARTY],
        "inner",
    )
    hot_keys = HotKeys.find(
        key_frequencies.filter(f"holders <= {SMALL_BLOCK}").select("clue")
    )
    pairs = lookup_join(
        source_match_keys.selectExpr(PARTY, block_sql),
        master_match_keys.selectExpr("master", block_sql),
        ["block"],
        "inner",
        hot=hot_keys,
    )
    return pairs.select(PARTY, "master")


def _find_exact_name_candidates(
    common_key_sources: DataFrame, common_key_masters: DataFrame
) -> DataFrame:
    """Find candidates among masters of any age that share a party's full name and one of its common match keys."""
    masters_by_name = common_key_masters.withColumn("words", col("master_words"))
    pairs = lookup_join(
        common_key_sources,
        masters_by_name,
        ["words"],
        "inner",
        condition="arrays_overlap(sought, offered)",
    )
    return _best_of_equals(
        pairs.withColumn("days_after_master", datediff("known_since", "master_since"))
    )


def _find_unresolved_parties(
    common_key_sources: DataFrame,
    scored: DataFrame,
    with_score: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find parties whose best score an unscored master could reach, and the lead buckets (``leads``) where it could.

    Such a master has a different name and shares only common match keys. The score is monotonic in each evidence
    type, so its upper bound occurs with either none or all of the evidence from the party's common keys of that type.
    """
    common_key_sources = common_key_sources.withColumn(
        "reach",
        struct(
            *(expr(FEATURES[key_type]).alias(key_type) for key_type in MATCH_KEY_TYPES)
        ),
    )
    lead_bucket_offsets = [
        0,
        *(sign * 2 * 4**power for sign in (1, -1) for power in range(15)),
    ]
    feature_values = {
        key_type: f"array_distinct(array(0, reach.{key_type}))"
        for key_type in MATCH_KEY_TYPES
    } | {
        "edits": f"CAST(array(NULL, -1) || sequence(1, {MAX_NAME_EDIT_DISTANCE}) AS ARRAY<STRING>)",
        "days_after_master": f"array({', '.join(map(str, lead_bucket_offsets))})",
    }
    feature_grid = common_key_sources.select("reach").distinct()
    for name, values in feature_values.items():
        feature_grid = feature_grid.withColumn(name, explode(expr(values)))
    upper_bounds = (
        with_score(
            feature_grid.withColumn("master_lead", expr(FEATURES["master_lead"]))
        )
        .groupBy("reach", "master_lead")
        .agg(expr("max(score) AS score"))
        .groupBy("reach")
        .agg(expr("collect_list(struct(master_lead, score)) AS ceilings"))
    )
    best_scores = scored.groupBy(PARTY).agg(
        *exprs("max(score) AS best", "collect_list(master) AS compared")
    )
    viable_lead_buckets = expr(
        "filter(ceilings, ceiling -> ceiling.score >= coalesce(best, 0)).master_lead"
    )
    sources_with_bounds = (
        common_key_sources.join(broadcast(upper_bounds), "reach")
        .join(best_scores, PARTY, "left")
        .withColumn("leads", viable_lead_buckets)
    )
    return sources_with_bounds.filter("size(leads) > 0").select(
        PARTY, "words", "known_since", "common", "sought", "compared", "leads"
    )


def _find_competing_candidates(
    unresolved: DataFrame, common_key_masters: DataFrame
) -> DataFrame:
    """Find candidates among all masters that share a common match key with an unresolved party.

    A party's low-weight keys sum to less than 1/9, which rounds to zero evidence. Masters that share only those keys
    differ only in edit distance and lead bucket. In an oversized block, the best match must therefore have a similar
    name or be the top dissimilar candidate of its lead bucket. If the top ``LEADERS`` masters are not enough to
    determine that candidate, the whole block is searched, as for any other key.
    """
    selective_keys = expr("filter(common, own -> own.holders <= 9 * size(common)).clue")
    probes = (
        materialize(unresolved.withColumn("telling", selective_keys))
        .selectExpr("*", "inline(common)")
        .drop("common")
    )
    master_match_keys = common_key_masters.selectExpr(
        "*", "inline(master_common)"
    ).drop("master_common")
    use_indexed_search = expr(
        f"holders > {CROWD} AND NOT array_contains(telling, clue)"
    )
    index_probes = probes.filter(use_indexed_search)
    if index_probes.isEmpty():
        return _best_of_equals(
            _filter_viable_pairs(_join_all_key_holders(probes, master_match_keys))
        )
    oversized_blocks = materialize(master_match_keys.filter(f"holders > {CROWD}"))
    dissimilar_candidates = materialize(
        _find_best_dissimilar_candidates(index_probes, oversized_blocks)
    )
    fallback_probes = index_probes.join(
        dissimilar_candidates.filter("is_open"), [PARTY, "clue"], "left_semi"
    )
    exhaustive_pairs = _join_all_key_holders(
        probes.filter(~use_indexed_search).unionByName(fallback_probes),
        master_match_keys,
    )
    candidates = _best_of_equals(
        _filter_viable_pairs(
            exhaustive_pairs.unionByName(
                _find_similar_name_candidates(index_probes, oversized_blocks)
            )
        )
    )
    return candidates.union(
        dissimilar_candidates.select(PARTY, "master").dropna()
    ).distinct()


def _filter_viable_pairs(pairs: DataFrame) -> DataFrame:
    """Keep unscored pairs whose lead bucket could still reach the party's best score."""
    return (
        pairs.withColumn("days_after_master", datediff("known_since", "master_since"))
        .filter(f"array_contains(leads, {FEATURES['master_lead']})")
        .filter("array_contains(compared, master) IS NOT TRUE")
    )


def _join_all_key_holders(probes: DataFrame, master_match_keys: DataFrame) -> DataFrame:
    """Join each party to every master that shares its match key (``clue``).

    Salting by ``tile`` spreads the pairs across tasks. They are pruned as they are produced, so the full join output
    is never materialized or shuffled.
    """
    spark = master_match_keys.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    probes = probes.withColumn(
        "tile", expr(f"explode(sequence(0, holders DIV {TILE}))")
    )
    salted_masters = master_match_keys.withColumn(
        "tile", expr(f"pmod(profile, holders DIV {TILE} + 1)")
    )
    join_keys = ["clue", "tile"]
    salted_masters = salted_masters.drop("holders").repartition(
        num_partitions, *join_keys
    )
    return (
        probes.repartition(num_partitions, *join_keys)
        .join(salted_masters.hint("merge"), join_keys)
        .drop("tile")
    )


def _find_similar_name_candidates(
    probes: DataFrame, oversized_blocks: DataFrame
) -> DataFrame:
    """Join each party to masters that share its match key and have a similar name. May return duplicate pairs.

    Each master name is split into ``MAX_NAME_EDIT_DISTANCE + 1`` segments. By the pigeonhole principle, some segment
    is unchanged and has no more edits than segments on either side of it, which bounds how far it can have shifted.
    """
    segment_ids = explode(sequence(lit(0), lit(MAX_NAME_EDIT_DISTANCE)))
    start, end = (
        f"CAST({segment} * size DIV {MAX_NAME_EDIT_DISTANCE + 1} AS INT)"
        for segment in ("piece", "(piece + 1)")
    )

    def build_segment_key_sql(name_col: str, shift: str) -> str:
        return f"xxhash64(clue, size, piece, substr({name_col}, {start} + {shift} + 1, {end} - {start})) AS piece_key"

    master_segments = oversized_blocks.filter("master_words IS NOT NULL").withColumns(
        {"size": length("master_words"), "piece": segment_ids}
    )
    shifts_sql = (
        f"explode(sequence(-{MAX_NAME_EDIT_DISTANCE}, {MAX_NAME_EDIT_DISTANCE}))"
    )
    probe_segments = (
        probes.withColumn("piece", segment_ids)
        .selectExpr("*", f"{shifts_sql} AS shift")
        .selectExpr("*", f"{shifts_sql} AS growth")
        .withColumn("size", expr("length(words) - growth"))
        .filter(
            f"size >= 0 AND abs(shift) <= piece AND abs(growth - shift) <= {MAX_NAME_EDIT_DISTANCE} - piece"
        )
    )
    return lookup_join(
        master_segments.selectExpr(
            *oversized_blocks.drop("clue", "holders").columns,
            build_segment_key_sql("master_words", "0"),
        ),
        probe_segments.selectExpr(
            *probes.columns, build_segment_key_sql("words", "shift")
        ).hint("merge"),
        ["piece_key"],
        "inner",
        condition=f"levenshtein(words, master_words, {MAX_NAME_EDIT_DISTANCE}) >= 0",
    ).drop("piece_key")


def _find_best_dissimilar_candidates(
    probes: DataFrame, oversized_blocks: DataFrame
) -> DataFrame:
    """Per party, match key and lead bucket, break the tie among masters with a dissimilar name and zero evidence.

    Dates are the leaves of a segment tree, so a few nodes cover a lead bucket's date range. Each node keeps its top
    ``LEADERS`` masters by profile. ``is_open`` flags an inconclusive result: a node may have more masters, and none
    of those it kept qualifies.
    """
    min_day, max_day = oversized_blocks.selectExpr(
        "unix_date(min(master_since))", "unix_date(max(master_since))"
    ).first()
    tree_height = (max_day - min_day + 1).bit_length()
    levels_sql = f"explode(sequence(0, {tree_height - 1})) AS level"
    leaf_offset = (1 << tree_height) - min_day

    def keep_top_masters(masters: DataFrame) -> DataFrame:
        row_number = expr(
            "row_number() OVER (PARTITION BY clue, is_named, block ORDER BY profile DESC)"
        )
        return masters.withColumn("place", row_number).filter(f"place <= {LEADERS}")

    leaf_sql = f"unix_date(master_since) + {leaf_offset}L AS block"
    daily_top_masters = keep_top_masters(
        oversized_blocks.selectExpr(
            "*", "master_words IS NOT NULL AS is_named", leaf_sql
        )
    )
    tree_nodes = (
        keep_top_masters(
            daily_top_masters.selectExpr("*", levels_sql).withColumn(
                "block", expr("shiftright(block, level)")
            )
        )
        .groupBy("clue", "is_named", "block")
        .agg(
            expr(
                "sort_array(collect_list(struct(profile, master, master_words, offered)), false) AS leaders"
            )
        )
    )
    inner_bound = "BIGINT(sign(lead) * pow(4, abs(lead) - 1))"
    outer_bound = "BIGINT(sign(lead) * (pow(4, abs(lead)) - 1))"
    first_leaf = f"greatest(unix_date(known_since) - greatest({inner_bound}, {outer_bound}), {min_day}) + {leaf_offset}"
    last_leaf = f"least(unix_date(known_since) - least({inner_bound}, {outer_bound}), {max_day}) + {leaf_offset}"
    covering_nodes = (
        probes.selectExpr("*", "explode(CAST(leads AS ARRAY<DOUBLE>)) AS lead")
        .selectExpr("*", levels_sql)
        .selectExpr("*", f"shiftright({first_leaf} - 1, level) + 1 AS low")
        .selectExpr("*", f"shiftright({last_leaf} + 1, level) - 1 AS high")
        .filter("low <= high")
        .selectExpr(
            "*",
            "stack(2, IF(low % 2 = 1, low, NULL), IF(high % 2 = 0, high, NULL)) AS block",
        )
        .filter("block IS NOT NULL")
    )
    is_dissimilar = f"""array_contains(compared, one.master) IS NOT TRUE AND NOT arrays_overlap(telling, one.offered)
        AND coalesce(levenshtein(words, one.master_words, {MAX_NAME_EDIT_DISTANCE}), -1) < 0"""
    first_dissimilar_sql = f"aggregate(leaders, get(leaders, -1), (best, one) -> coalesce(best, IF({is_dissimilar}, one, NULL)))"
    node_candidates = lookup_join(
        covering_nodes, tree_nodes, ["clue", "block"], "inner"
    ).withColumn("stranger", expr(first_dissimilar_sql))
    return node_candidates.groupBy(PARTY, "clue", "lead", "is_named").agg(
        expr("max_by(stranger.master, stranger.profile) AS master"),
        expr(f"bool_or(stranger IS NULL AND size(leaders) = {LEADERS}) AS is_open"),
    )


def _best_of_equals(pairs: DataFrame) -> DataFrame:
    """Deduplicate a party's candidates by shared common keys, edit distance and lead bucket; keep the highest profile."""
    features = exprs(
        "xxhash64(array_intersect(sought, offered))",
        FEATURES["edits"],
        FEATURES["master_lead"],
    )
    return (
        pairs.groupBy(PARTY, *features)
        .agg(expr("max_by(master, profile) AS master"))
        .select(PARTY, "master")
    )
