"""Reference SQL (DuckDB dialect) for the session and mining jobs, used to test them.

Each constant states what one job returns over views named after the shop's tables
(``shop_log``, ``catalog``, ``session_lines``, ``rule_lines``), written independently of
the Spark plans: levels are unrolled, subsets are self-joins, and thresholds use the
jobs' default parameters (sizes up to 3, support 2% of baskets rounded up).
"""

from __future__ import annotations


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes)


VALID_LOG_CTE = """
tok AS (
  SELECT *, list_filter(list_transform(string_split(products, ','), lambda t: trim(t)), lambda t: t <> '') AS toks
  FROM shop_log
),
valid AS (
  SELECT day, user_id, session_id, products, event_type, arrived_at, toks
  FROM tok
  WHERE session_id IS NOT NULL AND products IS NOT NULL AND event_type IN ('SALE', 'VIEW')
    AND len(list_filter(toks, lambda t: NOT regexp_full_match(t, 'p-[0-9]+'))) = 0
)"""

CATALOG_CTE = """
cat AS (SELECT DISTINCT product_id, replace(family_id, ' ', '') AS family_id FROM catalog)"""


def _sessions_ctes(event_filter: str = "TRUE") -> str:
    return f"""
ev AS (SELECT DISTINCT day, user_id, session_id, products, event_type FROM valid WHERE {event_filter}),
epf AS (
  SELECT x.*, c.family_id FROM (
    SELECT day, user_id, session_id, products, event_type,
           unnest(list_distinct(list_filter(list_transform(string_split(products, ','), lambda t: trim(t)), lambda t: t <> ''))) AS product_id
    FROM ev) x JOIN cat c USING (product_id)
),
efl AS (
  SELECT day, user_id, session_id, products, event_type, list_sort(list(family_id)) AS families
  FROM epf GROUP BY ALL
),
merged AS (
  SELECT session_id,
         min({{'day': day, 'user_id': user_id, 'event_type': event_type, 'families': families}}) AS least,
         list_sort(list_distinct(flatten(list(families)))) AS items
  FROM efl GROUP BY session_id
),
sessions AS (
  SELECT least.day AS day, least.user_id AS user_id, session_id, items, least.event_type AS event_type,
         least.families AS least_families
  FROM merged
)"""


def _num(x: str, prefix: str = "f-") -> str:
    return f"CAST(substr({x}, {len(prefix) + 1}) AS BIGINT)"


BASKETS_CTE = f"""
baskets AS (
  SELECT session_id AS basket_id, list_sort(list_distinct(list_transform(items, lambda x: {_num('x')}))) AS items
  FROM sessions
)"""

PARSE_SHOP_LOG_SQL = _with(VALID_LOG_CTE) + """
SELECT day, user_id, session_id, toks AS items, event_type, arrived_at FROM valid"""

PARSE_CATALOG_SQL = _with(CATALOG_CTE) + "\nSELECT product_id, family_id FROM cat"

DEDUPE_SHOP_LOG_SQL = _with(VALID_LOG_CTE) + """
SELECT day, user_id, session_id, products, event_type, min(arrived_at) AS arrived_at
FROM valid GROUP BY day, user_id, session_id, products, event_type"""

EVENT_PRODUCT_FAMILIES_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes()) + """
SELECT day, user_id, session_id, products, event_type, product_id, family_id FROM epf"""

EVENT_FAMILY_LISTS_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes()) + """
SELECT day, user_id, session_id, products, event_type, families FROM efl"""

FAMILY_SESSIONS_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes()) + """
SELECT day, user_id, session_id, items, event_type FROM sessions"""

REMERGE_SESSIONS_SQL = """
WITH lines AS (
  SELECT day, user_id, session_id, event_type,
         list_sort(list_filter(list_transform(string_split(families, ';'), lambda t: trim(t)), lambda t: t <> '')) AS families
  FROM session_lines
),
merged AS (
  SELECT session_id,
         min({'day': day, 'user_id': user_id, 'event_type': event_type, 'families': families}) AS least,
         list_sort(list_distinct(flatten(list(families)))) AS items
  FROM lines GROUP BY session_id
)
SELECT least.day AS day, least.user_id AS user_id, session_id, items, least.event_type AS event_type FROM merged"""

SESSION_FAMILY_BASKETS_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes(), BASKETS_CTE) + """
SELECT basket_id, items FROM baskets"""

USER_PRODUCT_BASKETS_SQL = _with(VALID_LOG_CTE) + f"""
, pairs AS (SELECT DISTINCT user_id, products, toks FROM valid),
tokens AS (SELECT user_id, unnest(toks) AS t FROM pairs)
SELECT user_id, list_sort(list({_num('t', 'p-')})) AS items FROM tokens GROUP BY user_id"""

BASKET_PAIRS_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes(), BASKETS_CTE) + """
, e AS (SELECT basket_id, unnest(items) AS v FROM baskets)
SELECT a.basket_id, [a.v, b.v] AS subset FROM e a JOIN e b ON a.basket_id = b.basket_id AND a.v < b.v"""

PAIR_COUNTS_SQL = _with(VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes(), BASKETS_CTE) + """
, e AS (SELECT basket_id, unnest(items) AS v FROM baskets)
SELECT [a.v, b.v] AS itemset, count(*) AS support
FROM e a JOIN e b ON a.basket_id = b.basket_id AND a.v < b.v GROUP BY a.v, b.v"""


def presence_itemsets_ctes(step: int = 0, basis_points: int = 200, max_size: int = 3) -> str:
    """Frequent itemsets of sizes 1 to ``max_size`` (2 or 3) over ``baskets``, presence counting."""
    third = "UNION ALL\n  SELECT 3, itemset, support FROM l3" if max_size >= 3 else ""
    return f"""
n AS (SELECT count(*) AS n FROM baskets WHERE len(items) > 0),
th AS (SELECT greatest(1, (n * {basis_points} + 9999) // 10000) AS s FROM n),
e AS (SELECT basket_id, unnest(items) AS v FROM baskets),
l1 AS (
  SELECT [v] AS itemset, count(*) AS support FROM e GROUP BY v
  HAVING count(*) >= (SELECT s FROM th)
),
e1 AS (SELECT e.* FROM e WHERE [v] IN (SELECT itemset FROM l1)),
l2 AS (
  SELECT [a.v, b.v] AS itemset, count(*) AS support
  FROM e1 a JOIN e1 b ON a.basket_id = b.basket_id AND a.v < b.v
  GROUP BY a.v, b.v HAVING count(*) >= (SELECT s FROM th) - {step}
),
l3 AS (
  SELECT [a.v, b.v, c.v] AS itemset, count(*) AS support
  FROM e1 a JOIN e1 b ON a.basket_id = b.basket_id AND a.v < b.v
            JOIN e1 c ON a.basket_id = c.basket_id AND b.v < c.v
  WHERE [a.v, b.v] IN (SELECT itemset FROM l2) AND [a.v, c.v] IN (SELECT itemset FROM l2)
    AND [b.v, c.v] IN (SELECT itemset FROM l2)
  GROUP BY a.v, b.v, c.v HAVING count(*) >= (SELECT s FROM th) - {step}
),
itemsets AS (
  SELECT 1 AS k, itemset, support FROM l1 UNION ALL
  SELECT 2, itemset, support FROM l2 {third}
)"""


RULES_CTE = """
subs AS (
  SELECT k, itemset, support,
         unnest(list_distinct(list_transform(range(1, k + 1), lambda i: list_concat(itemset[1:i - 1], itemset[i + 1:])))) AS antecedent
  FROM itemsets WHERE k >= 2
),
rules AS (
  SELECT s.k, s.antecedent, s.itemset, 100.0::DOUBLE * (s.support::DOUBLE / a.support::DOUBLE) AS confidence,
         a.support AS antecedent_support, s.support AS itemset_support
  FROM subs s JOIN itemsets a ON a.itemset = s.antecedent
)"""

_FAMILY = (VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes(), BASKETS_CTE)

FAMILY_ITEMSETS_SQL = _with(*_FAMILY, presence_itemsets_ctes()) + "\nSELECT k, itemset, support FROM itemsets"

FAMILY_ITEMSETS_DECAY_SQL = _with(*_FAMILY, presence_itemsets_ctes(step=1)) + "\nSELECT k, itemset, support FROM itemsets"

FAMILY_RULES_SQL = _with(*_FAMILY, presence_itemsets_ctes(), RULES_CTE) + "\nSELECT k, antecedent, itemset, confidence FROM rules"

SAVED_SESSIONS_CTE = f"""
sessions AS (SELECT * FROM ({REMERGE_SESSIONS_SQL}) WHERE len(items) > 0)"""

SAVED_SESSION_RULES_SQL = _with(SAVED_SESSIONS_CTE, BASKETS_CTE, presence_itemsets_ctes(), RULES_CTE) + """
SELECT k, antecedent, itemset, confidence FROM rules"""

CONFIDENT_FAMILY_RULES_SQL = FAMILY_RULES_SQL + " WHERE confidence >= 50.0"

RULES_WITH_SUPPORT_SQL = _with(*_FAMILY, presence_itemsets_ctes(), RULES_CTE) + """
SELECT k, antecedent, itemset, confidence, antecedent_support, itemset_support,
       (SELECT count(*) FROM baskets) AS baskets
FROM rules"""

TOP_RULES_SQL = _with(*_FAMILY, presence_itemsets_ctes(), RULES_CTE) + """
SELECT antecedent, rank, itemset, confidence FROM (
  SELECT antecedent, itemset, confidence,
         CAST(row_number() OVER (PARTITION BY antecedent ORDER BY confidence DESC, itemset ASC) AS INTEGER) AS rank
  FROM rules) WHERE rank <= 5"""

SALE_FAMILY_RULES_SQL = _with(
    VALID_LOG_CTE, CATALOG_CTE, _sessions_ctes("event_type = 'SALE'"), BASKETS_CTE, presence_itemsets_ctes(), RULES_CTE
) + "\nSELECT k, antecedent, itemset, confidence FROM rules"

USER_FAMILY_RULES_SQL = _with(
    VALID_LOG_CTE,
    CATALOG_CTE,
    _sessions_ctes(),
    f"""
baskets AS (
  SELECT user_id AS basket_id, list_sort(list_distinct(list_transform(flatten(list(items)), lambda x: {_num('x')}))) AS items
  FROM sessions GROUP BY user_id
)""",
    presence_itemsets_ctes(),
    RULES_CTE,
) + "\nSELECT k, antecedent, itemset, confidence FROM rules"


def _product_baskets_cte() -> str:
    return f"""
pairs AS (SELECT DISTINCT user_id, products, toks FROM valid),
ptok AS (SELECT user_id, unnest(toks) AS t FROM pairs),
baskets AS (SELECT user_id AS basket_id, list_sort(list_distinct(list({_num('t', 'p-')}))) AS items FROM ptok GROUP BY user_id)"""


PRODUCT_RULES_SQL = _with(
    VALID_LOG_CTE, _product_baskets_cte(), presence_itemsets_ctes(), RULES_CTE
) + "\nSELECT k, antecedent, itemset, confidence FROM rules"


def occurrence_itemsets_ctes(step: int, max_size: int, basis_points: int = 200) -> str:
    """Frequent multisets of sizes 1 to ``max_size`` (at most 3) over the ``bags`` CTE.

    ``bags`` holds one row per basket and distinct value with its multiplicity ``m``; a
    multiset's support is the sum over baskets of the product of ``C(m, uses)``.
    """
    c2 = "(m * (m - 1) // 2)"
    parts = [
        f"""
n AS (SELECT count(DISTINCT basket_id) AS n FROM bags),
th AS (SELECT greatest(1, (n * {basis_points} + 9999) // 10000) AS s FROM n),
l1 AS (SELECT [v] AS itemset, sum(m) AS support FROM bags GROUP BY v HAVING sum(m) >= (SELECT s FROM th)),
b1 AS (SELECT * FROM bags WHERE [v] IN (SELECT itemset FROM l1)),
c2 AS (
  SELECT [a.v, b.v] AS itemset, sum(a.m * b.m) AS support FROM b1 a JOIN b1 b ON a.basket_id = b.basket_id AND a.v < b.v GROUP BY a.v, b.v
  UNION ALL
  SELECT [v, v], sum({c2}) FROM b1 WHERE m >= 2 GROUP BY v
),
l2 AS (SELECT * FROM c2 WHERE support >= (SELECT s FROM th) - {step * 1} AND support > 0)"""
    ]
    if max_size >= 3:
        parts.append(
            f"""
c3 AS (
  SELECT [a.v, b.v, c.v] AS itemset, sum(a.m * b.m * c.m) AS support
  FROM b1 a JOIN b1 b ON a.basket_id = b.basket_id AND a.v < b.v JOIN b1 c ON a.basket_id = c.basket_id AND b.v < c.v
  GROUP BY a.v, b.v, c.v
  UNION ALL
  SELECT [a.v, a.v, b.v], sum((a.m * (a.m - 1) // 2) * b.m) FROM b1 a JOIN b1 b ON a.basket_id = b.basket_id AND a.v < b.v
  WHERE a.m >= 2 GROUP BY a.v, b.v
  UNION ALL
  SELECT [a.v, b.v, b.v], sum(a.m * (b.m * (b.m - 1) // 2)) FROM b1 a JOIN b1 b ON a.basket_id = b.basket_id AND a.v < b.v
  WHERE b.m >= 2 GROUP BY a.v, b.v
  UNION ALL
  SELECT [v, v, v], sum(m * (m - 1) * (m - 2) // 6) FROM b1 WHERE m >= 3 GROUP BY v
),
l3 AS (
  SELECT * FROM c3
  WHERE support >= (SELECT s FROM th) - {step * 1}
    AND [itemset[2], itemset[3]] IN (SELECT itemset FROM l2)
    AND [itemset[1], itemset[3]] IN (SELECT itemset FROM l2)
    AND [itemset[1], itemset[2]] IN (SELECT itemset FROM l2)
)"""
        )
    union = "SELECT 1 AS k, itemset, support FROM l1 UNION ALL SELECT 2, itemset, support FROM l2"
    if max_size >= 3:
        union += " UNION ALL SELECT 3, itemset, support FROM l3"
    parts.append(f"\nitemsets AS ({union})")
    return ",".join(parts)


OCCURRENCE_PRODUCT_ITEMSETS_SQL = _with(
    VALID_LOG_CTE,
    f"""
pairs AS (SELECT DISTINCT user_id, products, toks FROM valid),
ptok AS (SELECT user_id, unnest(toks) AS t FROM pairs),
bags AS (SELECT user_id AS basket_id, {_num('t', 'p-')} AS v, count(*) AS m FROM ptok GROUP BY ALL)""",
    occurrence_itemsets_ctes(step=0, max_size=2),
) + "\nSELECT k, itemset, support FROM itemsets"

REFERENCE_MODE_RULES_SQL = _with(
    VALID_LOG_CTE,
    CATALOG_CTE,
    _sessions_ctes(),
    """
rbaskets AS (
  SELECT session_id AS basket_id,
         list_concat(least_families, list_filter(items, lambda x: NOT list_contains(least_families, x))) AS labels
  FROM sessions
),
rtok AS (SELECT basket_id, unnest(labels) AS label FROM rbaskets),
bags AS (SELECT basket_id, CAST(substr(label, 3) AS BIGINT) AS v, count(*) AS m FROM rtok GROUP BY ALL)""",
    occurrence_itemsets_ctes(step=1, max_size=3),
    """
rules AS (
  SELECT i.k, a.itemset AS antecedent, i.itemset, 100.0::DOUBLE * (i.support::DOUBLE / a.support::DOUBLE) AS confidence
  FROM itemsets i JOIN itemsets a ON i.k = a.k + 1 AND list_has_all(i.itemset, a.itemset)
)""",
) + "\nSELECT k, antecedent, itemset, confidence FROM rules"
