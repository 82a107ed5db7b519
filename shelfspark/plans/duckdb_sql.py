"""Independent DuckDB statements of what the catalog jobs return.

Each constant is one SQL statement over tables registered as views under
their own names (``listings``, ``brand_aliases``).  The test-suite runs them
in DuckDB and compares with the Spark jobs, so the Spark plans are checked
against a second engine with its own parser, regex library and executor.
Rounding uses exact integer half-up arithmetic, as the Spark jobs do.
"""

from __future__ import annotations

from shelfspark import presets


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _first_match_sql(rules: list[tuple[str, str]], default: str | None) -> str:
    body = " ".join(f"WHEN {cond} THEN {_q(label)}" for cond, label in rules)
    tail = f" ELSE {_q(default)}" if default is not None else ""
    return f"CASE {body}{tail} END"


def _words(col: str, terms) -> str:
    return f"regexp_matches({col}, {_q(r'(?i)\b(' + '|'.join(terms) + r')\b')})"


def _size_group_sql(size: str = "size", number: str = "size_number") -> str:
    rules = [(f"{number} BETWEEN {lo} AND {hi}", label) for lo, hi, label in presets.SIZE_NUMBER_RANGES]
    rules += [(f"regexp_matches({size}, {_q('(?i)^(' + p + ')$')})", label)
              for p, label in presets.SIZE_TOKEN_PATTERNS]
    rules += [(f"{size} = {_q(tok)}", label) for tok, label in presets.SIZE_EXACT_TOKENS]
    return _first_match_sql(rules, presets.UNKNOWN_SIZE_GROUP)


def _non_band_sql(size: str = "size") -> str:
    return "(" + " OR ".join(f"regexp_matches({size}, {_q(p)})" for p in presets.NON_BAND_PATTERNS) + ")"


def _category_sql() -> str:
    rules = [(_words("product_name", terms), label) for label, terms in presets.CATEGORY_RULES]
    ruled = _first_match_sql(rules, presets.CATEGORY_FALLBACK)
    return f"coalesce(category, CASE WHEN product_name IS NOT NULL THEN {ruled} END)"


def _subcategory_sql() -> str:
    rules = [(f"({_words('product_name', terms)} OR {_words('description', terms)})", label)
             for label, terms in presets.SUBCATEGORY_RULES]
    return f"coalesce(subcategory, {_first_match_sql(rules, None)})"


def _color_sql() -> str:
    rules = [("(" + " OR ".join(f"contains(lower(color), {_q(s)})" for s in shades) + ")", label)
             for label, shades in presets.COLOR_FAMILIES]
    return f"coalesce({_first_match_sql(rules, None)}, {_q(presets.COLOR_FALLBACK)})"


def _half_up(num: str, den: str, scale: int = 100) -> str:
    return f"(CASE WHEN ({den}) > 0 THEN ((2*{scale}*({num}) + ({den})) // (2*({den}))) / 100.0 END)"


_PLAIN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_BRA_SIZES = ", ".join(_q(s) for s in presets.BRA_EXCLUDED_SIZES)
_BRA_CATS = ", ".join(_q(s) for s in presets.BRA_CATEGORIES)

# Distinct listing rows with split lists, counts, ratio, status and classification.
LISTING_CTE = f"""
d AS (SELECT DISTINCT * FROM listings),
l AS (
  SELECT d.*,
    regexp_split_to_array(total_sizes, ',\\s*') AS offered_sizes,
    regexp_split_to_array(available_size, ',\\s*') AS available_sizes
  FROM d),
lc AS (
  SELECT l.*,
    CAST(coalesce(len(offered_sizes), 0) AS INTEGER) AS total_offered_items,
    CAST(coalesce(len(available_sizes), 0) AS INTEGER) AS available_items
  FROM l),
ls AS (
  SELECT lc.*,
    {_half_up('available_items', 'total_offered_items')} AS availability_percentage
  FROM lc),
lst AS (
  SELECT ls.*,
    CASE WHEN availability_percentage < {presets.SANCTION_BELOW} THEN 'Sanction'
         WHEN availability_percentage < {presets.WARNING_BELOW} THEN 'Warning'
         WHEN availability_percentage IS NOT NULL THEN 'OK' END AS status
  FROM ls)"""

# Offered tokens of distinct listing rows, cleaned, parsed and grouped.
TOKEN_CTE = LISTING_CTE + f""",
tok AS (
  SELECT lst.*, generate_subscripts(offered_sizes, 1) - 1 AS size_pos, unnest(offered_sizes) AS raw_token
  FROM lst),
tc AS (
  SELECT tok.*,
    regexp_replace(regexp_replace(regexp_replace(raw_token, '\\s+', '', 'g'), '\\(.*?\\)', '', 'g'),
                   '[^a-zA-Z0-9]', '', 'g') AS size
  FROM tok),
tp AS (
  SELECT tc.*,
    TRY_CAST(regexp_extract(size, '(\\d+)', 1) AS INTEGER) AS size_number,
    regexp_extract(size, '([a-zA-Z]+)$', 1) AS size_letter
  FROM tc),
tg AS (
  SELECT tp.*, {_size_group_sql()} AS size_group,
    CASE WHEN list_contains(available_sizes, size) THEN 1 ELSE 0 END AS is_available,
    {_non_band_sql()} AS non_band
  FROM tp),
tf AS (SELECT * FROM tg WHERE NOT non_band AND size_group <> '{presets.UNKNOWN_SIZE_GROUP}')"""

# The enriched listing-size table.
ENRICHED_CTE = TOKEN_CTE + f""",
tk AS (
  SELECT tf.*, {_category_sql()} AS category_x, {_subcategory_sql()} AS subcategory_x,
    lower(trim(brand_name, ' ')) AS brand_key
  FROM tf),
tx AS (SELECT * FROM tk WHERE NOT coalesce(size IN ({_BRA_SIZES}) AND category_x IN ({_BRA_CATS}), FALSE)
       AND NOT (size IN ({_BRA_SIZES}) AND category_x IS NULL)),
enriched AS (
  SELECT request_id, size_pos, listing_id, retailer, scraped_at,
    CASE WHEN a.alias_key IS NOT NULL THEN a.brand_name ELSE tx.brand_key END AS brand_name,
    CASE WHEN a.alias_key IS NOT NULL THEN a.sub_brand_name ELSE '' END AS sub_brand_name,
    product_name, color, {_color_sql()} AS color_group,
    category_x AS category, subcategory_x AS subcategory,
    size, size_number, size_letter, size_group, is_available,
    total_offered_items, available_items, availability_percentage, status,
    CASE WHEN size_group = '{presets.SANCTIONED_SEGMENT}' AND status IN ('Sanction', 'Warning')
         THEN status ELSE '' END AS Warning_Sanction,
    rating,
    CASE WHEN TRY_CAST(review_count AS DOUBLE) <= {presets.MAX_REVIEW_COUNT}
         THEN CAST(review_count AS DOUBLE) END AS review_count,
    CASE WHEN regexp_matches(trim(mrp, ' '), '{_PLAIN}') THEN TRY_CAST(trim(mrp, ' ') AS DOUBLE) END
      AS sales_amount
  FROM tx LEFT JOIN brand_aliases a ON tx.brand_key = a.alias_key)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip()


NULL_PROFILE_SQL = """
SELECT count(*) - count(listing_id) AS listing_id, count(*) - count(retailer) AS retailer,
  count(*) - count(brand_name) AS brand_name, count(*) - count(product_name) AS product_name,
  count(*) - count(description) AS description, count(*) - count(color) AS color,
  count(*) - count(total_sizes) AS total_sizes, count(*) - count(available_size) AS available_size,
  count(*) - count(mrp) AS mrp, count(*) - count(rating) AS rating,
  count(*) - count(review_count) AS review_count, count(*) - count(category) AS category,
  count(*) - count(subcategory) AS subcategory, count(*) - count(url) AS url,
  count(*) - count(image_urls) AS image_urls, count(*) - count(scraped_at) AS scraped_at,
  count(*) - count(loaded_at) AS loaded_at, count(*) - count(request_id) AS request_id
FROM listings"""

DEDUP_AUDIT_SQL = """
SELECT count(*) AS n_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS n_after,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS n_removed
FROM listings"""

DEDUP_ROWS_SQL = """
SELECT DISTINCT request_id, listing_id, retailer, brand_name, product_name, description, color, total_sizes,
  available_size, mrp, rating, review_count, category, subcategory, url, image_urls, scraped_at, loaded_at
FROM listings"""

SPLIT_LISTS_SQL = _with(LISTING_CTE, "SELECT request_id, offered_sizes, available_sizes FROM l")

JOIN_LISTS_SQL = _with(LISTING_CTE, """
SELECT request_id, coalesce(array_to_string(offered_sizes, ','), '') AS total_sizes,
  coalesce(array_to_string(available_sizes, ','), '') AS available_size FROM l""")

EXPLODE_SIZES_SQL = _with(TOKEN_CTE, "SELECT request_id, size_pos, raw_token FROM tok")

CLEAN_SIZE_TOKEN_SQL = _with(TOKEN_CTE, "SELECT request_id, size_pos, raw_token, size FROM tc")

PARSE_SIZE_PARTS_SQL = _with(TOKEN_CTE, "SELECT request_id, size_pos, size, size_number, size_letter FROM tp")

SIZE_GROUP_SQL = _with(TOKEN_CTE, "SELECT request_id, size_pos, size, size_group FROM tg")

FILTER_SIZES_SQL = _with(TOKEN_CTE, """
SELECT request_id, size_pos, size, size_number, size_letter, size_group FROM tf""")

SIZE_AVAILABILITY_SQL = _with(TOKEN_CTE, "SELECT request_id, size_pos, size, is_available FROM tg")

SIZE_TOKEN_VOCABULARY_SQL = _with(TOKEN_CTE, """
SELECT size, count(*) AS n_rows, any_value(size_group) AS size_group,
  CASE WHEN any_value(non_band) THEN 'non_band'
       WHEN any_value(size_group) = 'Unknown' THEN 'unknown' ELSE 'kept' END AS fate
FROM tg GROUP BY size""")

AVAILABLE_NOT_OFFERED_SQL = _with(LISTING_CTE, """
SELECT request_id, avail_pos, token, listing_id, retailer FROM (
  SELECT request_id, listing_id, retailer, offered_sizes,
    generate_subscripts(available_sizes, 1) - 1 AS avail_pos, unnest(available_sizes) AS token
  FROM l)
WHERE NOT coalesce(list_contains(offered_sizes, token), FALSE)""")

LIST_COUNTS_SQL = _with(LISTING_CTE, "SELECT request_id, total_offered_items, available_items FROM lc")

AVAILABILITY_RATIO_SQL = _with(LISTING_CTE, """
SELECT request_id, availability_percentage FROM lst WHERE total_sizes IS NOT NULL""")

AVAILABILITY_STATUS_SQL = _with(LISTING_CTE, """
SELECT request_id, availability_percentage, status FROM lst WHERE total_sizes IS NOT NULL""")

SEGMENT_SANCTION_SQL = _with(TOKEN_CTE, """
SELECT request_id, size_pos, size_group, status,
  CASE WHEN size_group = 'Extra Large' AND status IN ('Sanction', 'Warning') THEN status ELSE '' END
    AS Warning_Sanction
FROM tf""")

CLEAN_AVAILABILITY_RATIO_SQL = _with(LISTING_CTE, """
, c AS (
  SELECT request_id,
    list_filter(list_transform(offered_sizes, lambda t: regexp_replace(regexp_replace(regexp_replace(
      t, '\\s+', '', 'g'), '\\(.*?\\)', '', 'g'), '[^a-zA-Z0-9]', '', 'g')), lambda t: t <> '') AS o,
    list_distinct(list_filter(list_transform(coalesce(available_sizes, []), lambda t: regexp_replace(
      regexp_replace(regexp_replace(t, '\\s+', '', 'g'), '\\(.*?\\)', '', 'g'), '[^a-zA-Z0-9]', '', 'g')),
      lambda t: t <> '')) AS a
  FROM l WHERE total_sizes IS NOT NULL),
n AS (
  SELECT request_id, CAST(len(o) AS INTEGER) AS n_offered,
    CAST(len(list_filter(a, lambda t: list_contains(o, t))) AS INTEGER) AS n_available
  FROM c)
SELECT request_id, n_offered, n_available, """ + _half_up("n_available", "n_offered") + """ AS ratio FROM n""")

NULL_OUTLIERS_SQL = """
SELECT DISTINCT request_id,
  CASE WHEN review_count <= 1000000 THEN CAST(review_count AS DOUBLE) END AS review_count
FROM listings"""

ASSIGN_CATEGORY_SQL = f"""
SELECT request_id, product_name, {_category_sql()} AS category
FROM (SELECT DISTINCT request_id, product_name, category FROM listings)"""

ASSIGN_SUBCATEGORY_SQL = f"""
SELECT request_id, {_subcategory_sql()} AS subcategory
FROM (SELECT DISTINCT request_id, product_name, description, subcategory FROM listings)"""

CANONICAL_BRAND_SQL = """
SELECT request_id,
  CASE WHEN a.alias_key IS NOT NULL THEN a.brand_name ELSE k END AS brand_name,
  CASE WHEN a.alias_key IS NOT NULL THEN a.sub_brand_name ELSE '' END AS sub_brand_name
FROM (SELECT DISTINCT request_id, lower(trim(brand_name, ' ')) AS k FROM listings) x
LEFT JOIN brand_aliases a ON x.k = a.alias_key"""

COLOR_FAMILY_SQL = f"""
SELECT request_id, color, {_color_sql()} AS color_group
FROM (SELECT DISTINCT request_id, color FROM listings)"""

EXCLUDE_CATEGORY_SIZES_SQL = _with(TOKEN_CTE, f"""
SELECT request_id, size_pos, size, category FROM (
  SELECT request_id, size_pos, size, {_category_sql()} AS category FROM tf)
WHERE NOT coalesce(size IN ({_BRA_SIZES}) AND category IN ({_BRA_CATS}), size IN ({_BRA_SIZES}))""")

UNMAPPED_BRAND_REPORT_SQL = """
SELECT k AS brand_key, count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings,
  count(DISTINCT retailer) AS n_retailers
FROM (SELECT DISTINCT request_id, listing_id, retailer, lower(trim(brand_name, ' ')) AS k
      FROM listings WHERE brand_name IS NOT NULL)
WHERE k NOT IN (SELECT alias_key FROM brand_aliases)
GROUP BY k"""

LISTING_VALIDATION_QUARANTINE_SQL = f"""
SELECT request_id, listing_id, reasons FROM (
  SELECT request_id, listing_id, list_filter([
    CASE WHEN mrp IS NULL OR NOT regexp_matches(trim(mrp, ' '), '{_PLAIN}') THEN 'bad_price' END,
    CASE WHEN brand_name IS NULL THEN 'null_brand' END,
    CASE WHEN retailer IS NULL THEN 'null_retailer' END,
    CASE WHEN total_sizes IS NULL OR total_sizes = '' THEN 'null_sizes' END,
    CASE WHEN review_count > 1000000 OR review_count < 0 THEN 'review_outlier' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM (SELECT DISTINCT * FROM listings))
WHERE len(reasons) > 0"""

LISTINGS_ENRICHED_SQL = _with(ENRICHED_CTE, """
SELECT request_id, size_pos, listing_id, retailer, brand_name, sub_brand_name, product_name, color,
  color_group, category, subcategory, size, size_number, size_letter, size_group, is_available,
  total_offered_items, available_items, availability_percentage, status, Warning_Sanction, rating,
  review_count, sales_amount
FROM enriched""")


def _share(group_cols: str, source: str, partition: str = "") -> str:
    over = f"OVER (PARTITION BY {partition})" if partition else "OVER ()"
    return f"""
SELECT {group_cols}, n_rows, ((20000 * n_rows + sum(n_rows) {over}) // (2 * sum(n_rows) {over})) / 100.0 AS pct
FROM (SELECT {group_cols}, count(*) AS n_rows FROM {source} GROUP BY {group_cols})"""


INVENTORY_SIZE_SHARE_SQL = _with(ENRICHED_CTE, _share("size_group", "enriched"))

SIZE_MIX_SQL = INVENTORY_SIZE_SHARE_SQL

RETAILER_SANCTIONS_SQL = _with(ENRICHED_CTE, """
SELECT retailer, count(*) FILTER (WHERE Warning_Sanction = 'Sanction') AS n_sanctions,
  count(*) FILTER (WHERE Warning_Sanction = 'Warning') AS n_warnings
FROM enriched GROUP BY retailer""")

BRA_FEATURE_SHARE_SQL = _with(ENRICHED_CTE + """,
bras AS (SELECT subcategory FROM enriched WHERE category = 'Bras')""", _share("subcategory", "bras"))

_PRICE = f"CASE WHEN regexp_matches(trim(mrp, ' '), '{_PLAIN}') THEN TRY_CAST(trim(mrp, ' ') AS DOUBLE) END"
_CLEAN = ("regexp_replace(regexp_replace(regexp_replace(t, '\\s+', '', 'g'), '\\(.*?\\)', '', 'g'), "
          "'[^a-zA-Z0-9]', '', 'g')")

LATEST_CTE = """
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM listings)
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, loaded_at DESC,
                                                           request_id DESC) = 1)"""

LISTING_LATEST_STATE_SQL = _with(LATEST_CTE, "SELECT * FROM latest")

PRICE_CHANGE_EVENTS_SQL = f"""
WITH q AS (
  SELECT listing_id, request_id, scraped_at, {_PRICE} AS price
  FROM (SELECT DISTINCT listing_id, request_id, scraped_at, mrp FROM listings)),
r AS (
  SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_at, request_id) AS old_price
  FROM q WHERE price IS NOT NULL)
SELECT listing_id, request_id, scraped_at, old_price, price AS new_price,
  CASE WHEN old_price <> 0 THEN 100.0 * (price - old_price) / old_price END AS pct_change
FROM r WHERE old_price IS NOT NULL AND price <> old_price"""

AVAILABILITY_CHANGE_EVENTS_SQL = f"""
WITH s AS (
  SELECT listing_id, request_id, scraped_at,
    list_sort(list_distinct(list_filter(list_transform(
      coalesce(regexp_split_to_array(available_size, ',\\s*'), []), lambda t: {_CLEAN}), lambda t: t <> '')))
      AS avail
  FROM (SELECT DISTINCT listing_id, request_id, scraped_at, available_size FROM listings)),
r AS (
  SELECT *, lag(avail) OVER w AS prev_avail, lag(scraped_at) OVER w AS prev_scraped_at
  FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at, request_id))
SELECT listing_id, scraped_at, request_id, prev_scraped_at,
  list_sort(list_filter(avail, lambda x: NOT list_contains(prev_avail, x))) AS added,
  list_sort(list_filter(prev_avail, lambda x: NOT list_contains(avail, x))) AS removed
FROM r WHERE prev_scraped_at IS NOT NULL AND avail <> prev_avail"""

CATEGORY_PRICE_SUMMARY_SQL = _with(LATEST_CTE, f"""
SELECT category, count(*) AS n_listings, count(price) AS n_priced, min(price) AS min_price,
  max(price) AS max_price, avg(price) AS avg_price, median(price) AS median_price
FROM (SELECT {_category_sql()} AS category, {_PRICE} AS price FROM latest)
GROUP BY category""")

TOP_BRANDS_PER_RETAILER_SQL = _with(LATEST_CTE, """
SELECT retailer, brand_name, n_listings, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT retailer, brand_name, n_listings, rank() OVER (PARTITION BY retailer ORDER BY n_listings DESC) AS rnk
  FROM (
    SELECT retailer, brand_name, count(DISTINCT listing_id) AS n_listings FROM (
      SELECT l.listing_id, l.retailer,
        CASE WHEN a.alias_key IS NOT NULL THEN a.brand_name ELSE lower(trim(l.brand_name, ' ')) END AS brand_name
      FROM latest l LEFT JOIN brand_aliases a ON lower(trim(l.brand_name, ' ')) = a.alias_key)
    WHERE retailer IS NOT NULL AND brand_name IS NOT NULL
    GROUP BY retailer, brand_name))
WHERE rnk <= 5""")

LATE_ARRIVAL_REPORT_SQL = """
SELECT retailer, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS n_late,
  max((epoch_us(loaded_at) - epoch_us(scraped_at)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT request_id, retailer, scraped_at, loaded_at FROM listings)
WHERE epoch_us(loaded_at) - epoch_us(scraped_at) > 24 * 3600000000
GROUP BY 1, 2"""

DAILY_RETAILER_AVAILABILITY_SQL = _with(LISTING_CTE, """
, daily AS (
  SELECT retailer, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS scrape_date, count(*) AS n_fetches,
    avg(availability_percentage) AS avg_ratio, count(*) FILTER (WHERE status = 'Sanction') AS n_sanction
  FROM lst WHERE total_sizes IS NOT NULL GROUP BY 1, 2)
SELECT *, avg(avg_ratio) OVER (PARTITION BY retailer ORDER BY scrape_date
  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_ratio_7d
FROM daily""")

RETAILER_AVAILABILITY_SCORECARD_SQL = _with(LISTING_CTE, """
SELECT retailer, count(*) AS n_fetches, count(*) FILTER (WHERE status = 'Sanction') AS n_sanction,
  count(*) FILTER (WHERE status = 'Warning') AS n_warning, count(*) FILTER (WHERE status = 'OK') AS n_ok,
  (count(*) FILTER (WHERE status = 'Sanction')) / count(*) AS sanction_rate
FROM lst WHERE total_sizes IS NOT NULL GROUP BY retailer""")

BRAND_SIZE_GROUP_MIX_SQL = _with(ENRICHED_CTE, """
SELECT brand_name, size_group, count(*) AS n_rows, count(*) FILTER (WHERE is_available = 1) AS n_available,
  (count(*) FILTER (WHERE is_available = 1)) / count(*) AS available_share
FROM enriched GROUP BY brand_name, size_group""")

STATUS_CUBE_SQL = _with(ENRICHED_CTE, """
SELECT retailer, category, size_group, CAST(grouping(retailer) AS INTEGER) AS g_retailer,
  CAST(grouping(category) AS INTEGER) AS g_category, CAST(grouping(size_group) AS INTEGER) AS g_size_group,
  count(*) AS n_rows, count(*) FILTER (WHERE status = 'Sanction') AS n_sanction,
  count(*) FILTER (WHERE status = 'Warning') AS n_warning
FROM enriched GROUP BY CUBE (retailer, category, size_group)""")

EXTRA_LARGE_SHORTFALL_SQL = _with(ENRICHED_CTE, """
SELECT *, CASE WHEN xl_rows > 0 AND other_rows > 0
  THEN xl_unavailable / xl_rows - other_unavailable / other_rows END AS gap
FROM (
  SELECT retailer,
    count(*) FILTER (WHERE size_group = 'Extra Large') AS xl_rows,
    count(*) FILTER (WHERE size_group = 'Extra Large' AND is_available = 0) AS xl_unavailable,
    count(*) FILTER (WHERE size_group <> 'Extra Large') AS other_rows,
    count(*) FILTER (WHERE size_group <> 'Extra Large' AND is_available = 0) AS other_unavailable
  FROM enriched GROUP BY retailer)""")

# Latest states with canonical brand, colour family, price and the same-product key.
PRODUCT_KEY_CTE = LATEST_CTE + f""",
b AS (
  SELECT l.listing_id, l.retailer, l.product_name, {_PRICE} AS price,
    CASE WHEN a.alias_key IS NOT NULL THEN a.brand_name ELSE lower(trim(l.brand_name, ' ')) END AS brand_name,
    {_color_sql()} AS color_group
  FROM latest l LEFT JOIN brand_aliases a ON lower(trim(l.brand_name, ' ')) = a.alias_key),
k AS (
  SELECT *, array_to_string(list_sort(list_filter(list_transform(
      regexp_split_to_array(CASE WHEN brand_name <> '' THEN replace(lower(product_name), lower(brand_name), '')
                                 ELSE lower(product_name) END, '\\s+'),
      lambda w: regexp_replace(w, '[^\\p{{L}}\\p{{Nd}}]', '', 'g')), lambda w: w <> '')), ' ') AS pkey
  FROM b WHERE brand_name IS NOT NULL AND product_name IS NOT NULL)"""

CROSS_RETAILER_PRICE_SPREAD_SQL = _with(PRODUCT_KEY_CTE, """
SELECT min(listing_id) AS group_id, brand_name, color_group, count(DISTINCT listing_id) AS n_listings,
  count(DISTINCT retailer) AS n_retailers, count(price) AS n_priced, min(price) AS min_price,
  max(price) AS max_price,
  CASE WHEN min(price) > 0 THEN 100.0 * (max(price) - min(price)) / min(price) END AS spread_pct,
  arg_min_null(retailer, (price, listing_id)) FILTER (WHERE price IS NOT NULL) AS cheapest_retailer,
  arg_min(listing_id, (price, listing_id)) FILTER (WHERE price IS NOT NULL) AS cheapest_listing_id
FROM k GROUP BY brand_name, color_group, pkey HAVING count(DISTINCT listing_id) >= 2""")

CROSS_RETAILER_PRODUCT_MATCH_SQL = _with(PRODUCT_KEY_CTE + """,
g AS (
  SELECT brand_name, color_group, pkey, min(listing_id) AS group_id, count(DISTINCT retailer) AS n_retailers
  FROM k GROUP BY brand_name, color_group, pkey HAVING count(DISTINCT listing_id) >= 2)""", """
SELECT k.listing_id, g.group_id, g.n_retailers
FROM k JOIN g ON k.brand_name = g.brand_name AND k.color_group = g.color_group AND k.pkey = g.pkey""")

STOCKOUT_EPISODES_SQL = f"""
WITH d AS (SELECT DISTINCT listing_id, request_id, scraped_at, total_sizes, available_size FROM listings),
f AS (
  SELECT listing_id, request_id, scraped_at,
    list_distinct(list_filter(list_transform(regexp_split_to_array(total_sizes, ',\\s*'), lambda t: {_CLEAN}),
                              lambda t: t <> '')) AS offered,
    list_distinct(list_filter(list_transform(coalesce(regexp_split_to_array(available_size, ',\\s*'), []),
                              lambda t: {_CLEAN}), lambda t: t <> '')) AS avail
  FROM d),
r AS (SELECT listing_id, request_id, scraped_at, unnest(offered) AS size, avail FROM f),
s AS (
  SELECT listing_id, size, request_id, scraped_at, list_contains(avail, size) AS in_stock,
    lag(list_contains(avail, size)) OVER (PARTITION BY listing_id, size ORDER BY scraped_at, request_id) AS prev
  FROM r),
flips AS (SELECT * FROM s WHERE (prev IS NULL AND NOT in_stock) OR prev <> in_stock),
p AS (
  SELECT *, lag(scraped_at) OVER w AS prev_at, lag(in_stock) OVER w AS prev_flip,
    lead(scraped_at) OVER w AS next_at
  FROM flips WINDOW w AS (PARTITION BY listing_id, size ORDER BY scraped_at, request_id))
SELECT listing_id, size, prev_at AS started_at, scraped_at AS ended_at,
  (epoch_us(scraped_at) - epoch_us(prev_at)) / 3600000000.0 AS hours_out, FALSE AS ongoing
FROM p WHERE in_stock AND prev_flip = FALSE
UNION ALL
SELECT listing_id, size, scraped_at AS started_at, NULL AS ended_at, NULL AS hours_out, TRUE AS ongoing
FROM p WHERE NOT in_stock AND next_at IS NULL"""

SIZE_RUN_GAPS_SQL = _with(TOKEN_CTE + """,
bands AS (
  SELECT DISTINCT request_id, listing_id, retailer, size_letter AS cup, size_number AS band FROM tg
  WHERE NOT non_band AND size_letter <> '' AND size_number BETWEEN 28 AND 56 AND size_number % 2 = 0),
runs AS (
  SELECT request_id, listing_id, retailer, cup, min(band) AS min_band, max(band) AS max_band,
    list_sort(list(band)) AS offered
  FROM bands GROUP BY request_id, listing_id, retailer, cup)""", """
SELECT request_id, listing_id, retailer, cup, min_band, max_band,
  list_filter(range(min_band, max_band + 1, 2), lambda b: NOT list_contains(offered, b)) AS missing_bands
FROM runs
WHERE len(list_filter(range(min_band, max_band + 1, 2), lambda b: NOT list_contains(offered, b))) > 0""")

# The token pipeline over latest states instead of all distinct rows.
_LATEST_TOKENS = (TOKEN_CTE.replace("d AS (SELECT DISTINCT * FROM listings),\n", "")
                  .replace("SELECT d.*", "SELECT latest.*").replace("FROM d)", "FROM latest)"))

RETAILER_ASSORTMENT_DEPTH_SQL = "WITH " + LATEST_CTE.strip() + ",\n" + _LATEST_TOKENS.strip() + f""",
per AS (
  SELECT lt.listing_id, lt.retailer, {_category_sql()} AS category, coalesce(b.n, 0) AS n_sizes
  FROM latest lt LEFT JOIN (SELECT listing_id, count(DISTINCT size) AS n FROM tf GROUP BY listing_id) b
    ON lt.listing_id = b.listing_id)
SELECT retailer, category, count(*) AS n_listings, avg(n_sizes) AS avg_band_sizes,
  max(n_sizes) AS max_band_sizes
FROM per GROUP BY retailer, category"""

LISTING_HISTORY_SQL = r"""
WITH counted AS (
  SELECT *, CASE WHEN regexp_full_match(trim(mrp), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(mrp) AS DOUBLE) END AS own_price
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY loaded_at DESC, request_id DESC) = 1),
priced AS (
  SELECT *, last_value(own_price IGNORE NULLS) OVER (PARTITION BY listing_id ORDER BY scraped_at
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM counted),
compared AS (
  SELECT *, row(price, retailer, brand_name, product_name, description, color, total_sizes, category, subcategory) AS content,
    lag(content) OVER w AS before, row_number() OVER w AS place
  FROM priced WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN place = 1 OR content IS DISTINCT FROM before THEN 1 ELSE 0 END)
                 OVER (PARTITION BY listing_id ORDER BY scraped_at) AS INT) AS version
  FROM compared),
versions AS (
  SELECT listing_id, version, min(scraped_at) AS valid_from, count(*) AS n_fetches, arg_min(content, scraped_at) AS c
  FROM numbered GROUP BY listing_id, version)
SELECT listing_id, version, valid_from, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to, n_fetches,
  c[1] AS price, c[2] AS retailer, c[3] AS brand_name, c[4] AS product_name, c[5] AS description, c[6] AS color,
  c[7] AS total_sizes, c[8] AS category, c[9] AS subcategory
FROM versions"""

SIZE_SURVIVAL_SQL = f"""
WITH counted AS (
  SELECT listing_id, scraped_at, list_distinct(list_transform(coalesce(regexp_split_to_array(available_size, ',\\s*'), []),
                                                              lambda t: {_CLEAN})) AS stocked
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY loaded_at DESC, request_id DESC) = 1),
placed AS (
  SELECT *, row_number() OVER w AS place, lead(scraped_at) OVER w AS next_at
  FROM counted WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)),
stock AS (SELECT * EXCLUDE stocked, unnest(stocked) AS size FROM placed),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY listing_id, size ORDER BY place) AS run FROM stock WHERE size <> ''),
spells AS (
  SELECT size, min(scraped_at) AS started, max(scraped_at) AS seen, arg_max(coalesce(next_at, TIMESTAMPTZ 'infinity'), place) AS gone
  FROM runs GROUP BY listing_id, size, run),
grouped AS (
  SELECT *, TRY_CAST(regexp_extract(size, '(\\d+)', 1) AS INTEGER) AS size_number, isfinite(gone) AS sold_out,
    CAST(ceil((epoch_us(CASE WHEN isfinite(gone) THEN gone ELSE seen END) - epoch_us(started)) / 86400000000) AS INT) AS days
  FROM spells),
kept AS (SELECT {_size_group_sql()} AS size_group, days, sold_out FROM grouped WHERE NOT {_non_band_sql()}),
ends AS (
  SELECT e.size_group, e.days, count(*) AS n_at_risk, count(*) FILTER (k.sold_out AND k.days = e.days) AS n_sold_out
  FROM (SELECT DISTINCT size_group, days FROM kept WHERE sold_out) e JOIN kept k ON k.size_group = e.size_group AND k.days >= e.days
  WHERE e.size_group <> '{presets.UNKNOWN_SIZE_GROUP}' GROUP BY ALL)
SELECT *, product(1 - n_sold_out / n_at_risk) OVER (PARTITION BY size_group ORDER BY days) AS survival FROM ends"""

DAILY_STOCK_SNAPSHOT_SQL = _with(ENRICHED_CTE + """,
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)), max(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM listings),
seen AS (
  SELECT snapshot_date, request_id FROM days JOIN d ON CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) <= snapshot_date
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, listing_id ORDER BY scraped_at DESC, loaded_at DESC, request_id DESC) = 1)""", """
SELECT snapshot_date, retailer, size_group, count(DISTINCT listing_id) AS n_listings, count(*) AS n_sizes,
  CAST(sum(is_available) AS BIGINT) AS n_available, sum(is_available) / count(*) AS share_available
FROM seen JOIN enriched USING (request_id) GROUP BY ALL""")

PRICE_CUT_CHECK_SQL = f"""
WITH priced AS (
  SELECT *, row_number() OVER w AS place, lag(price) OVER w AS old_price, lead(scraped_at) OVER w AS next_at
  FROM (SELECT DISTINCT listing_id, request_id, scraped_at, {_PRICE} AS price FROM listings) WHERE price IS NOT NULL
  WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at, request_id)),
cuts AS (
  SELECT c.request_id, c.listing_id, c.scraped_at, c.old_price, c.price AS new_price, min(p.price) AS prior_low
  FROM priced c JOIN priced p ON p.listing_id = c.listing_id AND p.place < c.place AND p.next_at > c.scraped_at - INTERVAL 720 HOUR
  WHERE c.price < c.old_price GROUP BY ALL)
SELECT *, CASE WHEN prior_low <> 0 THEN 100.0 * (prior_low - new_price) / prior_low END AS real_pct FROM cuts"""
