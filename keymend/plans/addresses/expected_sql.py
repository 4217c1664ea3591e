"""Expected results of the address queries, computed independently in DuckDB SQL over the extracts."""

WITH_KEYS = """
WITH RECURSIVE civic AS (
    SELECT *, replace(lower(part1 || part2 || part3), ' ', '') AS k FROM civic_addresses
), gis AS (
    SELECT *, replace(lower(address), ' ', '') AS k, replace(lower(road), ' ', '') AS road_key
    FROM gis_addresses
), road_list AS (
    SELECT replace(lower(road_name), ' ', '') AS k, min(row_id) AS row_id FROM roads GROUP BY 1
)"""

# DuckDB measures edit distance in bytes, so map non-ASCII characters in ``a.k`` and ``b.k`` to ASCII.
_EDIT_DISTANCE = """levenshtein(
    translate(a.k, regexp_replace(a.k || b.k, '[[:ascii:]]', '', 'g'), spare),
    translate(b.k, regexp_replace(a.k || b.k, '[[:ascii:]]', '', 'g'), spare))"""
_SPARE_LETTERS = "(SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS spare)"

_STANDARD_FORM = r"""array_to_string(list_transform(
    regexp_extract_all(lower({text}), '[\pL\p{{Nd}}]+'),
    lambda w: CASE w WHEN 'rd' THEN 'road' WHEN 'st' THEN 'street' WHEN 'ave' THEN 'avenue'
        WHEN 'dr' THEN 'drive' WHEN 'ln' THEN 'lane' WHEN 'cres' THEN 'crescent'
        WHEN 'pl' THEN 'place' WHEN 'hwy' THEN 'highway' ELSE w END), '')"""

LINK_ROADS = f"""{WITH_KEYS}
SELECT object_id, road, address, coalesce(r.row_id, road_row_id) AS road_row_id
FROM gis LEFT JOIN road_list r ON r.k = road_key
"""

LINK_ADDRESSES = f"""{WITH_KEYS}
SELECT address_id, part1, part2, part3,
    coalesce((SELECT min(object_id) FROM gis WHERE gis.k = civic.k), gis_object_id) AS gis_object_id
FROM civic
"""

LINK_ADDRESSES_STANDARDIZED = f"""{WITH_KEYS}
, local_forms AS (
    SELECT *, {_STANDARD_FORM.format(text="concat_ws(' ', part1, part2, part3)")} AS form FROM civic
), map_forms AS (
    SELECT *, {_STANDARD_FORM.format(text="address")} AS form FROM gis
), found AS (
    SELECT address_id,
        (SELECT min(object_id) FROM gis g WHERE g.k = c.k AND g.k <> '') AS by_key,
        (SELECT min(object_id) FROM map_forms g WHERE g.form = c.form AND g.form <> '') AS by_form
    FROM local_forms c
)
SELECT address_id, coalesce(by_key, by_form) AS object_id,
    CASE WHEN by_key IS NOT NULL THEN 'exact' WHEN by_form IS NOT NULL THEN 'standardized'
         ELSE 'none' END AS tier
FROM found
"""

ADDRESS_LINK_AUDIT = f"""{WITH_KEYS}
SELECT address_id,
    CASE WHEN c.k IS NULL THEN 'null_key' WHEN c.k = '' THEN 'blank_key'
         WHEN count(object_id) = 0 THEN 'no_match' WHEN count(object_id) > 1 THEN 'ambiguous'
         ELSE 'unique' END AS status,
    count(object_id) AS candidates, gis_object_id AS old_link,
    coalesce(min(object_id), gis_object_id) AS new_link,
    new_link IS DISTINCT FROM old_link AS changed
FROM civic c LEFT JOIN gis g ON g.k = c.k GROUP BY address_id, c.k, gis_object_id
"""

ADDRESS_KEY_RECONCILIATION = f"""{WITH_KEYS}
SELECT k AS address_key, coalesce(c.n, 0) AS civic_count, coalesce(g.n, 0) AS gis_count,
    c.id AS first_address_id, g.id AS first_object_id,
    CASE WHEN g.n IS NULL THEN 'civic_only' WHEN c.n IS NULL THEN 'gis_only'
         WHEN c.n = 1 AND g.n = 1 THEN 'one_to_one' ELSE 'duplicated' END AS relation
FROM (SELECT k, count(*) AS n, min(address_id) AS id FROM civic WHERE k <> '' GROUP BY k) c
FULL JOIN (SELECT k, count(*) AS n, min(object_id) AS id FROM gis WHERE k <> '' GROUP BY k) g
USING (k)
"""

ADDRESS_ROAD_CONSISTENCY = f"""{WITH_KEYS}
, points AS (
    SELECT * FROM gis WHERE k <> '' QUALIFY object_id = min(object_id) OVER (PARTITION BY k)
)
SELECT address_id, object_id, own.row_id AS civic_road_id, theirs.row_id AS gis_road_id
FROM civic JOIN points USING (k)
LEFT JOIN road_list own ON own.k = replace(lower(part3), ' ', '') AND own.k <> ''
LEFT JOIN road_list theirs ON theirs.k = road_key AND theirs.k <> ''
WHERE own.row_id IS DISTINCT FROM theirs.row_id
"""

ADDRESS_CLUSTERS = f"""{WITH_KEYS}
, records AS (
    SELECT struct_pack(side := 'civic', id := address_id) AS record, k FROM civic
    UNION ALL SELECT struct_pack(side := 'gis', id := object_id), k FROM gis
), links AS (
    SELECT struct_pack(side := 'civic', id := address_id) AS a,
        struct_pack(side := 'gis', id := object_id) AS b
    FROM civic JOIN gis ON object_id = gis_object_id
), ties AS (
    SELECT x.record AS a, y.record AS b FROM records x JOIN records y ON x.k = y.k AND x.k <> ''
    UNION SELECT a, b FROM links UNION SELECT b, a FROM links
), reach AS (
    SELECT record, record AS other FROM records
    UNION SELECT record, b FROM reach JOIN ties ON a = other
)
SELECT record.side AS side, record.id AS id, min(other).side AS cluster_side,
    min(other).id AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY record
"""

ROAD_FUZZY_MATCH = f"""{WITH_KEYS}
, unknown AS (
    SELECT road_key AS k, count(*) AS address_count FROM gis
    WHERE road_key <> '' AND road_key NOT IN (SELECT k FROM road_list WHERE k <> '') GROUP BY 1
), near AS (
    SELECT a.k, b.row_id, CAST({_EDIT_DISTANCE} AS INT) AS distance
    FROM unknown a, road_list b, {_SPARE_LETTERS}
    WHERE b.k <> '' AND abs(length(a.k) - length(b.k)) <= 2 AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY a.k ORDER BY distance, b.row_id) = 1
)
SELECT k AS road_key, address_count, row_id, distance FROM unknown LEFT JOIN near USING (k)
"""

ADDRESS_FUZZY_MATCH = f"""{WITH_KEYS}
, unknown AS (
    SELECT address_id, k FROM civic
    WHERE regexp_matches(k, '^[0-9]') AND k NOT IN (SELECT k FROM gis WHERE k IS NOT NULL)
), near AS (
    SELECT address_id, object_id, CAST({_EDIT_DISTANCE} AS INT) AS edits
    FROM unknown a
    JOIN gis b ON regexp_extract(a.k, '^[0-9]+') = regexp_extract(b.k, '^[0-9]+'), {_SPARE_LETTERS}
    WHERE edits <= 2
)
SELECT address_id, first(object_id ORDER BY edits, object_id) AS object_id,
    min(edits) AS distance, count(edits) AS candidates
FROM unknown LEFT JOIN near USING (address_id) GROUP BY address_id
"""

SIMILAR_ROAD_NAMES = f"""{WITH_KEYS}
, runs AS (
    SELECT DISTINCT row_id, substr(k, i, 3) AS run
    FROM (SELECT *, unnest(range(1, length(k) - 1)) AS i FROM road_list)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS n FROM runs
)
SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.run = b.run AND a.row_id < b.row_id
GROUP BY a.row_id, b.row_id, a.n, b.n HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))
"""
