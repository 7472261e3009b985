"""Reference SQL (DuckDB dialect) stating what the main tables contain.

These statements are an independent, row-set description of the jobs, used
by the tests to compare Spark's results with another engine over the same
inputs (registered as views named ``estimate_rows``, ``macro_rows``,
``bucket_rules`` and ``display_renames``). They are not used by the jobs.
"""

# Whitespace class of label and number trimming.
_WS = r"[ \t\n\r\f\v]"

# Title case of ASCII letter runs; any other character is kept as is.
_TITLE = (
    "array_to_string(list_transform(regexp_extract_all({x}, '[A-Za-z]+|[^A-Za-z]+'), "
    "lambda w: CASE WHEN regexp_matches(w, '^[A-Za-z]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label(x: str) -> str:
    stripped = _strip(x)
    no_colon = f"regexp_replace({stripped}, ':$', '')"
    return (
        f"CASE WHEN {x} IS NULL OR {stripped} = '' THEN ' ' ELSE "
        + _TITLE.format(x=no_colon)
        + " END"
    )


def _number(x: str, commas: bool = True) -> str:
    t = f"replace({x}, ',', '')" if commas else x
    return (
        f"CASE WHEN regexp_matches({t}, '^{_WS}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$') "
        f"THEN TRY_CAST({_strip(t)} AS DOUBLE) END"
    )


def _round(x: str, places: int) -> str:
    """Half toward zero on the exact binary value (Dekker's exact product)."""
    m = f"{10 ** places}.0"
    a = f"abs({x})"
    p = f"({a} * {m})"
    c = f"({a} * 134217729.0)"
    hi = f"({c} - ({c} - {a}))"
    err = f"(({hi} * {m} - {p}) + ({a} - {hi}) * {m})"
    units = (
        f"(floor({p}) + CASE WHEN {p} - floor({p}) > 0.5 OR ({p} - floor({p}) = 0.5 AND {err} > 0) "
        f"THEN 1 ELSE 0 END)"
    )
    signed = f"(CASE WHEN {x} < 0 THEN -{units} ELSE {units} END)"
    return f"CAST(CAST({signed} AS HUGEINT) AS DECIMAL(38,{places})) / {10 ** places}"


def _rounded(x: str, places: int) -> str:
    return f"CAST({_round(x, places)} AS DECIMAL(38,{places}))"


def _pct(num: str, den: str) -> str:
    return f"(({num}) / NULLIF({den}, 0) * 100)"


CLEAN_FACTS_CTE = f"""
lines AS (
  SELECT row_id, theme_cat, omb_cat, name, year AS year_text, orig_name, corp, indv, total8182,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at,
         {_strip('year')} AS y
  FROM estimate_rows
),
facts0 AS (
  SELECT row_id,
         {_label('theme_cat')} AS theme_cat,
         {_label('omb_cat')} AS omb_cat,
         replace({_label('name')}, ' (Normal Tax Method)', '') AS name,
         {_label('orig_name')} AS orig_name,
         CAST(split_part(y, '.', 1) AS BIGINT) AS year,
         {_number('corp')} * 1000000.0 AS corp,
         {_number('indv')} * 1000000.0 AS indv,
         {_number('total8182')} * 1000000.0 AS total8182,
         loaded_at
  FROM lines WHERE regexp_matches(y, '^[0-9]+(\\.[0-9]*)?$')
),
facts AS (
  SELECT *, CASE WHEN year IN (1981, 1982) THEN total8182 ELSE coalesce(corp + indv, corp, indv) END AS total
  FROM facts0
)"""

MACRO_CTE = f"""
sheet AS (
  SELECT row_id,
         CASE WHEN regexp_matches(substr(label, 1, 4), '^{_WS}*[+-]?[0-9]+{_WS}*$')
              THEN TRY_CAST({_strip('substr(label, 1, 4)')} AS BIGINT) END AS year,
         {_number('gdp', False)} AS gdp,
         {_number('price_index', False)} AS gdp_price_index
  FROM macro_rows
),
sheet_years AS (SELECT * FROM sheet WHERE year IS NOT NULL),
base AS (SELECT arg_min(gdp_price_index, row_id) AS idx FROM sheet_years WHERE year = {{base_year}}),
deflators AS (
  SELECT s.row_id, s.year, s.gdp * 1000000000.0 AS gdp, s.gdp_price_index / base.idx AS gdp_price_index
  FROM sheet_years s, base
)"""

COMPLETE_METRICS_CTE = f"""
enriched AS (
  SELECT f.*, d.gdp, d.gdp_price_index,
         f.corp / NULLIF(d.gdp_price_index, 0) AS corp_adj,
         f.indv / NULLIF(d.gdp_price_index, 0) AS indv_adj,
         f.total / NULLIF(d.gdp_price_index, 0) AS total_adj
  FROM facts f LEFT JOIN deflators d ON f.year = d.year
),
yt AS (SELECT year, sum(total) AS year_total, sum(corp) AS year_corp, sum(indv) AS year_indv FROM enriched GROUP BY year),
tt AS (SELECT year, theme_cat, sum(total) AS theme_cat_total FROM enriched GROUP BY year, theme_cat),
ot AS (SELECT year, omb_cat, sum(total) AS omb_cat_total FROM enriched GROUP BY year, omb_cat),
prior AS (SELECT name, year + 1 AS year, arg_min_null(total_adj, row_id) AS prior_total_adj FROM enriched GROUP BY name, year),
metrics AS (
  SELECT e.*,
         {_pct('e.total', 'yt.year_total')} AS percent_total,
         {_pct('e.corp', 'yt.year_corp')} AS percent_corp,
         {_pct('e.indv', 'yt.year_indv')} AS percent_indv,
         {_pct('e.total', 'tt.theme_cat_total')} AS percent_theme_cat,
         {_pct('e.total', 'ot.omb_cat_total')} AS percent_omb_cat,
         {_pct('e.total', 'e.gdp')} AS percent_gdp,
         {_pct('e.total_adj - p.prior_total_adj', 'p.prior_total_adj')} AS percent_change
  FROM enriched e
  JOIN yt USING (year)
  JOIN tt ON tt.year = e.year AND tt.theme_cat = e.theme_cat
  JOIN ot ON ot.year = e.year AND ot.omb_cat = e.omb_cat
  LEFT JOIN prior p ON p.year = e.year AND p.name = e.name
),
complete AS (
  SELECT row_id, omb_cat, name, year, corp, indv, total, gdp, gdp_price_index,
         {_rounded('corp_adj', 0)} AS corp_adj,
         {_rounded('indv_adj', 0)} AS indv_adj,
         {_rounded('total_adj', 0)} AS total_adj,
         {_rounded('percent_corp', 2)} AS percent_corp,
         {_rounded('percent_gdp', 2)} AS percent_gdp,
         {_rounded('percent_indv', 2)} AS percent_indv,
         {_rounded('percent_omb_cat', 2)} AS percent_omb_cat,
         {_rounded('percent_total', 2)} AS percent_total,
         {_rounded('percent_change', 2)} AS percent_change,
         orig_name,
         theme_cat, {_rounded('percent_theme_cat', 2)} AS percent_theme_cat
  FROM metrics
)"""

COMPLETE_COLUMN_LIST = (
    "row_id, omb_cat, name, year, corp, indv, total, gdp, gdp_price_index, corp_adj, indv_adj, "
    "total_adj, percent_corp, percent_gdp, percent_indv, percent_omb_cat, percent_total, "
    "percent_change, orig_name"
)


def complete_table_sql(base_year: int = 2015, facts_filter: str = "") -> str:
    """The complete table; ``facts_filter`` restricts the lines first."""
    facts = CLEAN_FACTS_CTE
    if facts_filter:
        facts = facts.replace("FROM facts0\n)", f"FROM facts0 WHERE {facts_filter}\n)")
    return (
        "WITH "
        + facts
        + ","
        + MACRO_CTE.replace("{base_year}", str(base_year))
        + ","
        + COMPLETE_METRICS_CTE
        + f"\nSELECT {COMPLETE_COLUMN_LIST} FROM complete"
    )


CLEAN_ESTIMATES_SQL = (
    "WITH " + CLEAN_FACTS_CTE + "\nSELECT row_id, theme_cat, omb_cat, name, orig_name, year, corp, indv, "
    "total8182, total, loaded_at FROM facts"
)

COMPLETE_TABLE_SQL = complete_table_sql(2015)


ROUTING_CTE = """
arm_hits AS (
  SELECT c.row_id, r.rule_id, r.bucket_rank, r.bucket_label, r.arm
  FROM complete c JOIN bucket_rules r
    ON contains(c.name, r.contains_text)
   AND NOT coalesce(list_bool_or(list_transform(r.exclude_words, lambda w: contains(c.name, w))), false)
),
claim AS (SELECT row_id, min(bucket_rank) AS bucket_rank FROM arm_hits GROUP BY row_id),
members AS (
  SELECT h.row_id, h.bucket_label, h.arm FROM arm_hits h JOIN claim USING (row_id)
  WHERE h.bucket_rank = claim.bucket_rank
)"""


def combined_table_sql(count_once: bool = False, keep_unmatched: bool = False) -> str:
    """The combined table (optionally with the two corrective options)."""
    member_rows = (
        "(SELECT row_id, min(bucket_label) AS bucket_label FROM members GROUP BY row_id)"
        if count_once
        else "members"
    )
    macro_filter = "" if keep_unmatched else "WHERE c.gdp IS NOT NULL AND c.gdp_price_index IS NOT NULL"
    return (
        complete_table_sql(2015).replace("\nSELECT " + COMPLETE_COLUMN_LIST + " FROM complete", "")
        + ","
        + ROUTING_CTE
        + f""",
rollup AS (
  SELECT m.bucket_label AS name, c.year, c.gdp, c.gdp_price_index,
         sum(c.corp) AS corp, sum(c.indv) AS indv, sum(c.total) AS total,
         sum(CAST(c.corp_adj AS DOUBLE)) AS corp_adj, sum(CAST(c.indv_adj AS DOUBLE)) AS indv_adj,
         sum(CAST(c.total_adj AS DOUBLE)) AS total_adj
  FROM {member_rows} m JOIN complete c USING (row_id)
  {macro_filter}
  GROUP BY m.bucket_label, c.year, c.gdp, c.gdp_price_index
),
bucket_rows AS (
  SELECT CAST(NULL AS BIGINT) AS row_id, ' ' AS omb_cat, r.name, r.year, r.corp, r.indv, r.total, r.gdp,
         r.gdp_price_index,
         {_rounded('r.corp_adj', 0)} AS corp_adj, {_rounded('r.indv_adj', 0)} AS indv_adj,
         {_rounded('r.total_adj', 0)} AS total_adj,
         {_rounded(_pct('r.corp', 'yt.year_corp'), 2)} AS percent_corp,
         {_rounded(_pct('r.total', 'r.gdp'), 2)} AS percent_gdp,
         {_rounded(_pct('r.indv', 'yt.year_indv'), 2)} AS percent_indv,
         CAST(NULL AS DECIMAL(38,2)) AS percent_omb_cat,
         {_rounded(_pct('r.total', 'yt.year_total'), 2)} AS percent_total,
         {_rounded(_pct('r.total_adj - p.total_adj', 'p.total_adj'), 2)} AS percent_change
  FROM rollup r JOIN yt USING (year)
  LEFT JOIN rollup p ON p.name = r.name AND p.year = r.year - 1
),
stacked AS (
  SELECT row_id, omb_cat, name, year, corp, indv, total, gdp, gdp_price_index, corp_adj, indv_adj,
         total_adj, percent_corp, percent_gdp, percent_indv, percent_omb_cat, percent_total, percent_change
  FROM complete WHERE row_id NOT IN (SELECT row_id FROM claim)
  UNION ALL SELECT * FROM bucket_rows
),
keyed AS (SELECT row_number() OVER () AS k, * FROM stacked),
rename_steps AS (SELECT row_number() OVER (ORDER BY rename_id) AS step, match_text, replacement FROM display_renames),
renamed AS (
  SELECT k, 0 AS step, name FROM keyed
  UNION ALL
  SELECT r.k, r.step + 1,
         regexp_replace(r.name, '(?i)' || regexp_escape(s.match_text),
                        replace(s.replacement, '\\', '\\\\'), 'g')
  FROM renamed r JOIN rename_steps s ON s.step = r.step + 1
)
SELECT s.row_id, s.omb_cat, n.name, s.year, s.corp, s.indv, s.total, s.gdp, s.gdp_price_index, s.corp_adj,
       s.indv_adj, s.total_adj, s.percent_corp, s.percent_gdp, s.percent_indv, s.percent_omb_cat,
       s.percent_total, s.percent_change
FROM keyed s JOIN renamed n ON n.k = s.k AND n.step = (SELECT count(*) FROM rename_steps)"""
    ).replace("WITH ", "WITH RECURSIVE ", 1)


COMBINED_TABLE_SQL = combined_table_sql()
COMBINED_TABLE_CONSERVING_SQL = combined_table_sql(count_once=True, keep_unmatched=True)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = {"base_year": "2015"}
_FACTS = CLEAN_FACTS_CTE
_MACRO = MACRO_CTE.replace("{base_year}", "2015")
_ALL = _with(_FACTS, _MACRO, COMPLETE_METRICS_CTE)
_LINES_ONLY = "WITH " + CLEAN_FACTS_CTE.split("facts0 AS")[0].rstrip().rstrip(",")

# Line-level problems, as used by the audit and the quarantine.
_AMOUNT_INVALID = (
    "({x} IS NOT NULL AND {x} NOT IN ('', 'NA', 'NULL', 'NaN', 'nan') AND NOT regexp_matches(replace({x}, ',', ''), "
    f"'^{_WS}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$'))"
)
_BLANK = f"({{x}} IS NULL OR {_strip('{x}')} = '')"
_YEAR_OK = "regexp_matches(y, '^[0-9]+(\\.[0-9]*)?$')"

AUDIT_ESTIMATES_SQL = _with(_FACTS.split("facts0 AS")[0].rstrip().rstrip(","), _MACRO) + f""",
issues AS (
  SELECT 'missing_year' AS issue, 'year' AS field, CAST(NULL AS VARCHAR) AS value FROM lines WHERE {_BLANK.format(x='year_text')}
  UNION ALL SELECT 'invalid_year', 'year', year_text FROM lines WHERE NOT {_BLANK.format(x='year_text')} AND NOT {_YEAR_OK}
  UNION ALL SELECT 'missing_text', 'theme_cat', NULL FROM lines WHERE {_YEAR_OK} AND {_BLANK.format(x='theme_cat')}
  UNION ALL SELECT 'missing_text', 'omb_cat', NULL FROM lines WHERE {_YEAR_OK} AND {_BLANK.format(x='omb_cat')}
  UNION ALL SELECT 'missing_text', 'name', NULL FROM lines WHERE {_YEAR_OK} AND {_BLANK.format(x='name')}
  UNION ALL SELECT 'invalid_amount', 'corp', corp FROM lines WHERE {_YEAR_OK} AND {_AMOUNT_INVALID.format(x='corp')}
  UNION ALL SELECT 'invalid_amount', 'indv', indv FROM lines WHERE {_YEAR_OK} AND {_AMOUNT_INVALID.format(x='indv')}
  UNION ALL SELECT 'invalid_amount', 'total8182', total8182 FROM lines WHERE {_YEAR_OK} AND {_AMOUNT_INVALID.format(x='total8182')}
),
detected AS (SELECT arg_min(year, row_id) AS base_year FROM sheet_years WHERE gdp_price_index = 1.0)
SELECT issue, field, value, count(*) AS n FROM issues GROUP BY ALL
UNION ALL SELECT 'rebase', 'gdp_price_index', CAST(base_year AS VARCHAR), 1 FROM detected WHERE base_year IS NOT NULL AND base_year <> 2015
UNION ALL SELECT 'repeated_macro_year', 'year', CAST(year AS VARCHAR), count(*) FROM sheet_years GROUP BY year HAVING count(*) > 1"""

REJECT_LINES_SQL = _LINES_ONLY + f"""
SELECT * FROM (SELECT row_id, theme_cat, omb_cat, name, year_text AS year, orig_name, corp, indv, total8182,
       list_sort(list_filter([
         CASE WHEN {_BLANK.format(x='year_text')} THEN 'missing_year' END,
         CASE WHEN NOT {_BLANK.format(x='year_text')} AND NOT {_YEAR_OK} THEN 'invalid_year' END,
         CASE WHEN {_BLANK.format(x='theme_cat')} THEN 'missing_theme_cat' END,
         CASE WHEN {_BLANK.format(x='omb_cat')} THEN 'missing_omb_cat' END,
         CASE WHEN {_BLANK.format(x='name')} THEN 'missing_name' END,
         CASE WHEN {_AMOUNT_INVALID.format(x='corp')} THEN 'invalid_corp' END,
         CASE WHEN {_AMOUNT_INVALID.format(x='indv')} THEN 'invalid_indv' END,
         CASE WHEN {_AMOUNT_INVALID.format(x='total8182')} THEN 'invalid_total8182' END
       ], lambda p: p IS NOT NULL)) AS problems
FROM lines) WHERE len(problems) > 0"""

LATEST_ESTIMATES_SQL = _with(_FACTS) + """
SELECT row_id, theme_cat, omb_cat, name, orig_name, year, corp, indv, total8182, total, loaded_at, n_lines
FROM (SELECT *, row_number() OVER k AS rn, count(*) OVER k AS n_lines FROM facts
      WINDOW k AS (PARTITION BY theme_cat, omb_cat, name, orig_name, year ORDER BY loaded_at DESC, row_id DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
WHERE rn = 1"""

QUERY_SQL = {
    "build_complete_table": COMPLETE_TABLE_SQL,
    "real_cost_core": _ALL + " SELECT row_id, name, year, total_adj, percent_total, percent_gdp, percent_change FROM complete",
    "complete_table_other_base": complete_table_sql(2009),
    "complete_table_as_of": complete_table_sql(2015, "loaded_at <= TIMESTAMP '2015-06-30 00:00:00'"),
    "build_combined_table": COMBINED_TABLE_SQL,
    "combined_table_conserving": COMBINED_TABLE_CONSERVING_SQL,
    "clean_estimates": CLEAN_ESTIMATES_SQL,
    "require_year": _with(_FACTS) + " SELECT row_id, year FROM facts",
    "derive_total": _with(_FACTS) + " SELECT row_id, year, total FROM facts",
    "normalize_labels": _LINES_ONLY + f" SELECT row_id, {_label('theme_cat')} AS theme_cat, {_label('omb_cat')} AS omb_cat, "
    f"{_label('name')} AS name, {_label('orig_name')} AS orig_name FROM lines",
    "strip_qualifiers": _LINES_ONLY + f" SELECT row_id, replace({_label('name')}, ' (Normal Tax Method)', '') AS series_name FROM lines",
    "parse_amounts": _LINES_ONLY + f" SELECT row_id, {_number('corp')} AS corp, {_number('indv')} AS indv, "
    f"{_number('total8182')} AS total8182 FROM lines",
    "scale_units": _LINES_ONLY + f" SELECT row_id, {_number('corp')} * 1000000.0 AS corp, {_number('indv')} * 1000000.0 AS indv, "
    f"{_number('total8182')} * 1000000.0 AS total8182 FROM lines",
    "extract_year": _with(_MACRO) + " SELECT row_id, year FROM sheet",
    "read_macro_sheet": _with(_MACRO) + " SELECT row_id, year, gdp, gdp_price_index FROM sheet_years",
    "detect_base_year": _with(_MACRO) + " SELECT (SELECT arg_min(year, row_id) FROM sheet_years WHERE gdp_price_index = 1.0) AS base_year",
    "rebase_index": _with(_MACRO) + " SELECT row_id, year, gdp_price_index FROM deflators",
    "prepare_deflators": _with(_MACRO) + " SELECT row_id, year, gdp, gdp_price_index FROM deflators",
    "attach_macro": _ALL + " SELECT row_id, year, gdp, gdp_price_index FROM enriched",
    "deflate": _ALL + " SELECT row_id, year, corp_adj, indv_adj, total_adj FROM enriched",
    "year_totals": _ALL + " SELECT year, year_total, year_corp, year_indv FROM yt",
    "category_totals": _ALL + " SELECT year, 'theme_cat' AS category_kind, theme_cat AS category, theme_cat_total AS category_total FROM tt"
    " UNION ALL SELECT year, 'omb_cat', omb_cat, omb_cat_total FROM ot",
    "attach_totals": _ALL + " SELECT e.row_id, yt.year_total, yt.year_corp, yt.year_indv, tt.theme_cat_total, ot.omb_cat_total"
    " FROM enriched e JOIN yt USING (year) JOIN tt ON tt.year = e.year AND tt.theme_cat = e.theme_cat"
    " JOIN ot ON ot.year = e.year AND ot.omb_cat = e.omb_cat",
    "share_of_year": _ALL + " SELECT row_id, percent_total, percent_corp, percent_indv FROM metrics",
    "share_of_category": _ALL + " SELECT row_id, percent_theme_cat, percent_omb_cat FROM metrics",
    "share_of_gdp": _ALL + " SELECT row_id, percent_gdp FROM metrics",
    "year_over_year": _ALL + " SELECT row_id, percent_change FROM metrics",
    "round_amounts": _ALL + " SELECT row_id, corp_adj, indv_adj, total_adj FROM complete",
    "round_percents": _ALL + " SELECT row_id, percent_corp, percent_indv, percent_total, percent_theme_cat, percent_omb_cat,"
    " percent_gdp, percent_change FROM complete",
    "publisher_category_shares": _ALL + " SELECT row_id, theme_cat, year, name, percent_theme_cat FROM complete",
    "select_matching": _with(_FACTS) + " SELECT row_id, name FROM facts WHERE contains(name, 'Capital Gains')",
    "exclude_matching": _with(_FACTS) + " SELECT row_id, name FROM facts WHERE contains(name, 'Capital Gains')"
    " AND NOT contains(name, 'Death') AND NOT contains(name, 'Home') AND NOT contains(name, 'Gift')",
    "bucket_members": _ALL + "," + ROUTING_CTE + " SELECT row_id, bucket_label, arm FROM members",
    "unclaimed_rows": _ALL + "," + ROUTING_CTE + " SELECT row_id, name FROM complete WHERE row_id NOT IN (SELECT row_id FROM claim)",
    "repeated_lines": "SELECT min(row_id) AS first_row_id, name, year, count(*) AS n FROM estimate_rows"
    " GROUP BY theme_cat, omb_cat, name, year, orig_name, corp, indv, total8182, loaded_at HAVING count(*) >= 2",
    "latest_estimates": LATEST_ESTIMATES_SQL,
    "audit_estimates": AUDIT_ESTIMATES_SQL,
    "reject_lines": REJECT_LINES_SQL,
    "arrival_by_year": _with(_FACTS) + " SELECT year, count(*) AS n_lines, min(loaded_at) AS first_loaded_at,"
    " max(loaded_at) AS last_loaded_at,"
    " CAST(floor(epoch_us(max(loaded_at) - make_timestamp(year + 1, 1, 1, 0, 0, 0)) / 86400000000) AS BIGINT)"
    " AS max_delay_days FROM facts GROUP BY year",
    "series_history": _ALL + " SELECT name, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,"
    " count(*) AS n_facts, max(year) - min(year) + 1 - count(DISTINCT year) AS missing_years,"
    " CAST(sum(total_adj) AS DECIMAL(38,0)) AS total_adj_sum FROM complete GROUP BY name",
    "duplicate_series_years": _with(_FACTS) + " SELECT name, year, count(*) AS n_rows, min(row_id) AS first_row_id,"
    " count(DISTINCT total) AS n_distinct_totals,"
    " count(DISTINCT (theme_cat, omb_cat, corp, indv, total8182, total)) = 1 AS identical"
    " FROM facts GROUP BY name, year HAVING count(*) >= 2",
    "series_year_gaps": _with(_FACTS) + ", spans AS (SELECT name, min(year) AS first_year, max(year) AS last_year FROM facts GROUP BY name)"
    " SELECT s.name, g.missing_year, s.first_year, s.last_year FROM spans s,"
    " LATERAL (SELECT unnest(range(s.first_year + 1, s.last_year)) AS missing_year) g"
    " WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.name = s.name AND f.year = g.missing_year)",
}

QUERY_SQL["complete_table_latest"] = (
    COMPLETE_TABLE_SQL.replace(
        "facts AS (\n  SELECT *, CASE",
        "facts_all AS (\n  SELECT *, CASE",
    ).replace(
        "\nenriched AS (",
        "\nfacts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY theme_cat, omb_cat, name, orig_name, year"
        " ORDER BY loaded_at DESC, row_id DESC) AS rn FROM facts_all) WHERE rn = 1),\nenriched AS (",
    )
)

# Streamed versions must end equal to the batch tables.
QUERY_SQL["rank_movement"] = (
    _ALL
    + """,
yearly AS (
  SELECT name, year, CAST(sum(total_adj) AS DECIMAL(38,0)) AS total_adj
  FROM complete WHERE total_adj IS NOT NULL GROUP BY name, year
),
ranked AS (
  SELECT name, year, total_adj,
         row_number() OVER (PARTITION BY year ORDER BY total_adj DESC, name) AS rank
  FROM yearly
)
SELECT r.year, r.name, r.total_adj, r.rank, p.rank AS prior_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.name = r.name AND p.year = r.year - 1"""
)
QUERY_SQL["category_gdp_trend"] = (
    _ALL
    + f""",
cat_years AS (
  SELECT omb_cat, year, sum(total) AS total, max(gdp) AS gdp,
         {_rounded(_pct('sum(total)', 'max(gdp)'), 2)} AS percent_gdp
  FROM complete GROUP BY omb_cat, year
)
SELECT c.omb_cat, c.year, c.total, c.gdp, c.percent_gdp,
       CAST(c.percent_gdp - p.percent_gdp AS DECIMAL(38,2)) AS change_points
FROM cat_years c LEFT JOIN cat_years p ON p.omb_cat = c.omb_cat AND p.year = c.year - 1"""
)
QUERY_SQL["bucket_member_detail"] = (
    _ALL
    + ","
    + ROUTING_CTE
    + """ SELECT m.bucket_label, c.year, m.arm, m.row_id, c.name AS member_name, c.total, c.total_adj,
       (c.gdp IS NOT NULL AND c.gdp_price_index IS NOT NULL) AS counted
FROM members m JOIN complete c USING (row_id)"""
)
