"""Reference SQL (DuckDB dialect) for the rule parsing, recommendation and comparison jobs.

Written over views named after the shop's tables, with the jobs' default parameters:
rule set ``full_run`` against ``recent_run``, family labels ``f-``.
"""

from __future__ import annotations

from basketry.plans.mine_sql import CATALOG_CTE, SAVED_SESSIONS_CTE, VALID_LOG_CTE, _sessions_ctes, _with

VALID_RULES_CTE = r"""
rl AS (
  SELECT rule_set, k, antecedent AS a_raw, itemset AS i_raw, confidence AS c_raw,
         CASE WHEN regexp_full_match(antecedent, '\[ *-?[0-9]+( *, *-?[0-9]+)* *\]')
              THEN list_sort(list_transform(string_split(regexp_replace(antecedent, '[\[\] ]', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT))) END AS a,
         CASE WHEN regexp_full_match(itemset, '\[ *-?[0-9]+( *, *-?[0-9]+)* *\]')
              THEN list_sort(list_transform(string_split(regexp_replace(itemset, '[\[\] ]', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT))) END AS i,
         CASE WHEN regexp_full_match(trim(confidence), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(confidence) AS DOUBLE) END AS c
  FROM rule_lines
),
rl_ok AS (
  SELECT *, (a IS NOT NULL AND i IS NOT NULL AND len(list_filter(a, lambda x: x IS NULL)) = 0 AND len(list_filter(i, lambda x: x IS NULL)) = 0
             AND c IS NOT NULL AND isfinite(c) AND k IS NOT NULL AND rule_set IS NOT NULL
             AND len(i) = len(a) + 1 AND k = len(i)
             AND list_bool_and(list_transform(list_distinct(a),
                   lambda x: len(list_filter(a, lambda y: y = x)) <= len(list_filter(i, lambda y: y = x))))) AS ok
  FROM rl
),
valid_rules AS (SELECT rule_set, k, a AS antecedent, i AS itemset, c AS confidence FROM rl_ok WHERE ok)"""

PARSE_RULE_LINES_SQL = _with(VALID_RULES_CTE) + "\nSELECT rule_set, k, antecedent, itemset, confidence FROM valid_rules"


def _labelled(rule_set: str = "full_run", prefix: str = "f-", where: str = "TRUE") -> str:
    return f"""
lrules AS (
  SELECT DISTINCT list_transform(antecedent, lambda x: '{prefix}' || CAST(x AS VARCHAR)) AS antecedent,
                  list_transform(itemset, lambda x: '{prefix}' || CAST(x AS VARCHAR)) AS itemset
  FROM valid_rules WHERE rule_set = '{rule_set}' AND {where}
)"""


HISTORY_CTE = """
history AS (
  SELECT user_id, list_sort(list_distinct(flatten(list(items)))) AS items
  FROM sessions WHERE event_type = 'SALE' GROUP BY user_id
)"""

MATCHES_CTE = """
matches AS (
  SELECT h.user_id, r.antecedent, r.itemset, h.items FROM history h, lrules r WHERE list_has_all(h.items, r.antecedent)
),
recs AS (SELECT user_id, list_sort(list_distinct(flatten(list(itemset)))) AS items, first(items) AS owned FROM matches GROUP BY user_id)"""

_BASE = (VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes(), VALID_RULES_CTE, HISTORY_CTE)

PURCHASE_HISTORY_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes(), HISTORY_CTE) + "\nSELECT user_id, items FROM history"

PRODUCT_HISTORY_SQL = _with(VALID_LOG_CTE) + """
, sale AS (SELECT user_id, unnest(toks) AS t FROM valid WHERE event_type = 'SALE')
SELECT user_id, list_sort(list_distinct(list(substr(t, 3)))) AS items FROM sale GROUP BY user_id"""

USER_ITEM_PURCHASES_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes()) + """
, bought AS (SELECT user_id, unnest(items) AS item FROM sessions WHERE event_type = 'SALE')
SELECT user_id, item, count(*) AS sessions FROM bought GROUP BY user_id, item"""

USER_TRANSACTIONS_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes()) + """
SELECT user_id, list_sort(list(items)) AS transactions FROM sessions WHERE event_type = 'SALE' GROUP BY user_id"""

LABELLED_RULES_SQL = _with(VALID_RULES_CTE, _labelled()) + "\nSELECT antecedent, itemset FROM lrules"

MATCHES_SQL = _with(*_BASE, _labelled(), MATCHES_CTE) + "\nSELECT user_id, antecedent, itemset FROM matches"

RECOMMENDATIONS_SQL = _with(*_BASE, _labelled(), MATCHES_CTE) + "\nSELECT user_id, items FROM recs"

NEW_ITEM_RECOMMENDATIONS_SQL = _with(*_BASE, _labelled(), MATCHES_CTE) + """
SELECT user_id, list_sort(list_filter(items, lambda x: NOT list_contains(owned, x))) AS items FROM recs"""

SAVED_HISTORY_RECOMMENDATIONS_SQL = _with(SAVED_SESSIONS_CTE, VALID_RULES_CTE, HISTORY_CTE, _labelled(), MATCHES_CTE) + """
SELECT user_id, items FROM recs"""

RANKED_RECOMMENDATIONS_SQL = _with(*_BASE) + """,
scored AS (
  SELECT user_id, item, max(confidence) AS score
  FROM (
    SELECT h.user_id, h.items, r.confidence, 'f-' || unnest(r.itemset) AS item
    FROM history h, (SELECT * FROM valid_rules WHERE rule_set = 'full_run') r
    WHERE list_has_all(h.items, list_transform(r.antecedent, lambda x: 'f-' || x))
  ) WHERE NOT list_contains(items, item) GROUP BY user_id, item
),
ranked AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item) AS INT) AS rank, item, score FROM scored)
SELECT user_id, rank, item, score FROM ranked WHERE rank <= 10"""

RECOMMENDATION_LINES_SQL = _with(*_BASE, _labelled(), MATCHES_CTE) + """
SELECT '(' || user_id || ',' || array_to_string(items, ' ') || ')' AS line FROM recs"""

COVERAGE_SQL = _with(*_BASE, _labelled(), MATCHES_CTE) + """
SELECT (SELECT count(*) FROM history) AS users_with_history,
       (SELECT count(*) FROM recs WHERE len(items) > 0) AS users_recommended,
       CASE WHEN (SELECT count(*) FROM history) > 0
            THEN (SELECT count(*) FROM recs WHERE len(items) > 0)::DOUBLE / (SELECT count(*) FROM history) END AS coverage"""

_SETS = """
sa AS (SELECT DISTINCT antecedent, itemset, confidence FROM valid_rules WHERE rule_set = 'full_run'),
sb AS (SELECT DISTINCT antecedent, itemset, confidence FROM valid_rules WHERE rule_set = 'recent_run'),
aligned AS (
  SELECT sa.antecedent, sa.itemset, sa.confidence AS confidence_a, sb.confidence AS confidence_b,
         abs(sa.confidence - sb.confidence) AS abs_diff
  FROM sa JOIN sb ON sa.antecedent = sb.antecedent AND sa.itemset = sb.itemset
)"""

ALIGNED_RULE_PAIRS_SQL = _with(VALID_RULES_CTE, _SETS) + "\nSELECT * FROM aligned"

RULE_SET_DRIFT_SQL = _with(VALID_RULES_CTE, _SETS) + """
SELECT sum(abs_diff) AS total_abs_diff, count(*) AS pairs FROM aligned HAVING count(*) > 0"""

RULE_SET_DIFF_SQL = _with(VALID_RULES_CTE) + """
, ma AS (SELECT antecedent, itemset, max(confidence) AS c FROM valid_rules WHERE rule_set = 'full_run' GROUP BY ALL),
mb AS (SELECT antecedent, itemset, max(confidence) AS c FROM valid_rules WHERE rule_set = 'recent_run' GROUP BY ALL)
SELECT coalesce(ma.antecedent, mb.antecedent) AS antecedent, coalesce(ma.itemset, mb.itemset) AS itemset,
       ma.c AS confidence_a, mb.c AS confidence_b,
       CASE WHEN ma.c IS NOT NULL AND mb.c IS NOT NULL THEN 'both' WHEN ma.c IS NOT NULL THEN 'only_a' ELSE 'only_b' END AS status,
       abs(ma.c - mb.c) AS abs_diff
FROM ma FULL OUTER JOIN mb ON ma.antecedent = mb.antecedent AND ma.itemset = mb.itemset"""
