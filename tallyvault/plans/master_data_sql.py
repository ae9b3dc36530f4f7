"""DuckDB reference queries for the master data jobs that have exact results."""

from tallyvault.plans.common_sql import IS_CURRENT

RESOLVED_CHAINS_SQL = f"""
WITH RECURSIVE pointers AS (
    SELECT counterparty_rk,
        first(uniq_counterparty_rk ORDER BY effective_from_date DESC, uniq_counterparty_rk) AS target
    FROM counterparty_x_uniq_counterparty WHERE {IS_CURRENT} AND counterparty_rk <> uniq_counterparty_rk
    GROUP BY counterparty_rk
),
ending(counterparty_rk, final_rk, hops) AS (
    SELECT counterparty_rk, target, 1 FROM pointers WHERE target NOT IN (SELECT counterparty_rk FROM pointers)
    UNION ALL
    SELECT p.counterparty_rk, final_rk, hops + 1 FROM pointers p JOIN ending e ON p.target = e.counterparty_rk
)
SELECT counterparty_rk, final_rk, hops, hops IS NULL AS endless FROM pointers LEFT JOIN ending USING (counterparty_rk)
"""
