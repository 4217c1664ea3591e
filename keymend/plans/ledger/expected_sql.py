"""Independent DuckDB SQL that computes the ledger queries' expected results from the extracts."""

WITH_MAPPING = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT old_index, new_index FROM account_map WHERE old_index <> new_index
), mapping AS (
    SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY old_index) = 1
), moved AS (
    SELECT l.*, coalesce(m.new_index, l.account_index) AS result, m.old_index IS NOT NULL AS mapped
    FROM ledger_lines l LEFT JOIN mapping m ON m.old_index = l.account_index
)"""

# Flags whether each row of ``{lines}`` is retained by the merge, and adds its post-merge amount.
_MERGE_CTE_TEMPLATE = """
, ranked AS (
    SELECT *,
        doc_id IS NOT NULL AND bool_or(mapped) OVER place AS merging,
        row_number() OVER (place ORDER BY account_index, line_id) AS nth,
        CASE WHEN bool_and(amount IS NOT NULL) OVER place THEN sum(amount) OVER place END AS total
    FROM {lines} WINDOW place AS (PARTITION BY doc_id, result)
), merged AS (
    SELECT *, NOT merging OR nth = 1 AS survives,
        CAST(CASE WHEN merging THEN total ELSE amount END AS DECIMAL(19,5)) AS new_amount
    FROM ranked
)"""

WITH_MERGED_LINES = WITH_MAPPING + _MERGE_CTE_TEMPLATE.format(lines="moved")

_WITH_CHAINS = f"""{WITH_MAPPING}
, walk AS (
    SELECT old_index, new_index AS reached, 1 AS hops, [old_index] AS visited FROM mapping
    UNION ALL
    SELECT w.old_index, m.new_index, hops + 1, list_append(visited, reached)
    FROM walk w JOIN mapping m ON m.old_index = w.reached
    WHERE NOT list_contains(visited, reached)
), chains AS (
    SELECT old_index, reached AS final_index, hops
    FROM walk WHERE reached NOT IN (SELECT old_index FROM mapping)
)"""

LEDGER_REMAP = f"""{WITH_MERGED_LINES}
SELECT line_id, doc_id, result AS account_index, new_amount AS amount, memo, posted_at
FROM merged WHERE survives
"""

LEDGER_REMAP_HEADERS = f"""{WITH_MAPPING}
SELECT doc_id,
    coalesce(d.new_index, debit_index) AS debit_index,
    coalesce(c.new_index, credit_index) AS credit_index,
    coalesce(o.new_index, overhead_index) AS overhead_index,
    posted_at
FROM ledger_headers
LEFT JOIN mapping d ON d.old_index = debit_index
LEFT JOIN mapping c ON c.old_index = credit_index
LEFT JOIN mapping o ON o.old_index = overhead_index
"""

LEDGER_REMAP_ASSETS = f"""{WITH_MAPPING}
SELECT asset_id, doc_id, coalesce(new_index, account_index) AS account_index, amount
FROM asset_lines LEFT JOIN mapping ON old_index = account_index
"""

LEDGER_REMAP_STEPWISE = f"""{WITH_MAPPING}
, twos AS (
    SELECT new_index, min(old_index) AS low, max(old_index) AS high
    FROM mapping GROUP BY new_index HAVING count(*) = 2
), counted AS (
    SELECT l.*, t.new_index AS pair, account_index = low AS survivor,
        count(*) FILTER (account_index = low) OVER place AS lows,
        count(*) FILTER (account_index = high) OVER place AS highs,
        max(amount) FILTER (account_index = high) OVER place AS sibling
    FROM moved l LEFT JOIN twos t ON mapped AND t.new_index = result
    WINDOW place AS (PARTITION BY doc_id, t.new_index)
), stepped AS (
    SELECT *, doc_id IS NOT NULL AND lows + highs > 1 AND NOT (lows > 0 AND highs > 1) AS handled
    FROM counted
), remaining AS (
    SELECT * FROM stepped WHERE NOT handled OR survivor
)
SELECT line_id, doc_id,
    CASE WHEN doc_id NOT IN (
        SELECT doc_id FROM remaining WHERE pair IS NOT NULL
        GROUP BY doc_id, pair HAVING count(*) > 1
    ) THEN result ELSE account_index END AS account_index,
    CAST(CASE WHEN handled THEN amount + sibling ELSE amount END AS DECIMAL(19,5)) AS amount
FROM remaining
"""

LEDGER_STEPWISE_DAMAGE = f"""
SELECT l.doc_id, coalesce(sum(l.amount), 0) AS total_before,
    coalesce(sum(r.amount), 0) - total_before AS difference,
    count(r.line_id) - count(r.amount) - count(*) + count(l.amount) AS amounts_blanked
FROM ledger_lines l LEFT JOIN ({LEDGER_REMAP_STEPWISE}) r ON r.line_id = l.line_id
GROUP BY l.doc_id HAVING difference <> 0 OR amounts_blanked > 0
"""

LEDGER_REMAP_TRANSITIVE = f"""{_WITH_CHAINS}
, chained AS (
    SELECT l.*, coalesce(final_index, account_index) AS result, final_index IS NOT NULL AS mapped
    FROM ledger_lines l LEFT JOIN chains ON old_index = account_index
){_MERGE_CTE_TEMPLATE.format(lines="chained")}
SELECT line_id, doc_id, result AS account_index, new_amount AS amount FROM merged WHERE survives
"""

LEDGER_REMAP_INCREMENTAL = f"""{WITH_MERGED_LINES}
SELECT min(line_id) AS first_line_id, doc_id, result AS account_index,
    min(new_amount) AS amount, count(*) AS source_lines
FROM merged GROUP BY doc_id, result, CASE WHEN NOT merging THEN line_id END
"""

LEDGER_REMAP_ROLLBACK = f"""{WITH_MERGED_LINES}
SELECT line_id, doc_id, account_index, amount, memo,
    CASE WHEN NOT survives THEN 'reinserted'
         WHEN mapped OR new_amount IS DISTINCT FROM amount THEN 'reverted'
         ELSE 'none' END AS undo
FROM merged
"""

LEDGER_REMAP_DRY_RUN = f"""{WITH_MERGED_LINES}
SELECT line_id, doc_id, CASE WHEN survives THEN 'update' ELSE 'delete' END AS change,
    account_index AS old_index, CASE WHEN survives THEN result END AS new_index,
    amount AS old_amount, CASE WHEN survives THEN m.new_amount END AS new_amount
FROM merged m WHERE NOT survives OR mapped OR m.new_amount IS DISTINCT FROM amount
"""

REMAP_COLLISIONS = f"""{WITH_MAPPING}
SELECT doc_id, result AS new_index, count(*) AS line_count,
    count(DISTINCT account_index) AS source_accounts,
    count(*) FILTER (NOT mapped) AS already_there,
    CASE WHEN count(amount) = count(*) THEN sum(amount) END AS total
FROM moved WHERE doc_id IS NOT NULL
GROUP BY doc_id, result HAVING count(*) > 1 AND bool_or(mapped)
"""

LEDGER_DOUBLE_POSTINGS = """
SELECT min(line_id) AS first_line_id, doc_id, account_index, amount, count(*) AS copies,
    CAST(sum(amount) - amount AS DECIMAL(38,5)) AS excess
FROM ledger_lines
WHERE doc_id IS NOT NULL AND account_index IS NOT NULL AND amount IS NOT NULL
GROUP BY doc_id, account_index, amount, memo, posted_at HAVING count(*) > 1
"""

CROSSWALK_AUDIT = f"""{WITH_MAPPING}
SELECT old_index, new_index, copies,
    CASE WHEN old_index IS NULL OR new_index IS NULL THEN 'incomplete'
         WHEN old_index = new_index THEN 'self'
         WHEN old_index NOT IN (SELECT old_index FROM mapping) THEN 'conflict'
         WHEN new_index IN (SELECT old_index FROM mapping) THEN 'chained'
         WHEN (SELECT count(*) FROM mapping m WHERE m.new_index = e.new_index) > 1 THEN 'merge'
         ELSE 'ok' END AS status,
    (SELECT count(*) FROM ledger_lines WHERE account_index = e.old_index) AS line_count
FROM (SELECT old_index, new_index, count(*) AS copies FROM account_map GROUP BY ALL) e
"""

CROSSWALK_RESOLVE_CHAINS = f"""{_WITH_CHAINS}
SELECT old_index, final_index, hops,
    CASE WHEN hops IS NULL THEN 'cycle' ELSE 'resolved' END AS status
FROM mapping LEFT JOIN chains USING (old_index)
"""

RETIRED_ACCOUNT_REFERENCES = f"""{WITH_MAPPING}
, held AS (
    SELECT 'debit' AS place, debit_index AS account_index FROM ledger_headers
    UNION ALL SELECT 'credit', credit_index FROM ledger_headers
    UNION ALL SELECT 'overhead', overhead_index FROM ledger_headers
    UNION ALL SELECT 'line', account_index FROM ledger_lines
    UNION ALL SELECT 'asset', account_index FROM asset_lines
), states AS (
    SELECT place, account_index, true AS original FROM held
    UNION ALL
    SELECT place, coalesce(new_index, account_index), false
    FROM held LEFT JOIN mapping ON old_index = account_index
)
SELECT place, account_index,
    count(*) FILTER (original) AS rows_before, count(*) FILTER (NOT original) AS rows_after
FROM states WHERE account_index IN (SELECT old_index FROM account_map)
GROUP BY place, account_index
"""

ACCOUNT_BALANCE_BRIDGE = f"""{WITH_MAPPING}
, earlier AS (
    SELECT account_index, sum(amount) AS balance, sum(amount) FILTER (mapped) AS moving
    FROM moved WHERE account_index IS NOT NULL GROUP BY account_index
), later AS (
    SELECT result AS account_index, sum(amount) AS balance, sum(amount) FILTER (mapped) AS moving
    FROM moved WHERE result IS NOT NULL GROUP BY result
)
SELECT account_index, coalesce(e.balance, 0) AS balance_before, coalesce(e.moving, 0) AS moved_out,
    coalesce(l.moving, 0) AS moved_in, coalesce(l.balance, 0) AS balance_after
FROM earlier e FULL JOIN later l USING (account_index)
"""

RESTATED_MONTHLY_BALANCES = f"""{WITH_MAPPING}
, months AS (
    SELECT result AS account_index, CAST(date_trunc('month', posted_at) AS DATE) AS month,
        sum(greatest(amount, 0)) AS debits, sum(greatest(-amount, 0)) AS credits
    FROM moved WHERE result IS NOT NULL AND amount IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sum(debits - credits) OVER (PARTITION BY account_index ORDER BY month) AS closing_balance
FROM months
"""

SEGMENT_RECLASSIFICATION = f"""{WITH_MAPPING}
, divisions AS (
    SELECT old_index,
        coalesce(min(split_part(old_account, '-', 2))
            FILTER (rtrim(old_account, ' ') SIMILAR TO '[0-9]+(-[0-9]+){{4}}'), 'unknown')
            AS old_division,
        coalesce(min(split_part(new_account, '-', 2))
            FILTER (rtrim(new_account, ' ') SIMILAR TO '[0-9]+(-[0-9]+){{4}}'), 'unknown')
            AS new_division
    FROM account_map JOIN mapping USING (old_index, new_index) GROUP BY old_index
)
SELECT old_division, new_division, count(DISTINCT old_index) AS accounts, count(*) AS line_count,
    coalesce(sum(amount), 0) AS amount
FROM ledger_lines JOIN divisions ON old_index = account_index
GROUP BY old_division, new_division
"""

DOCUMENT_RECONCILIATION = f"""{WITH_MAPPING}
, headers AS ({LEDGER_REMAP_HEADERS}
), documents AS (
    SELECT doc_id, count(*) AS lines, count(amount) AS amounts, sum(amount) AS balance,
        list(DISTINCT result) AS accounts
    FROM moved WHERE doc_id IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, coalesce(lines, 0) AS line_count, coalesce(balance, 0) AS total,
    CASE WHEN h.doc_id IS NULL THEN 'no_header'
         WHEN lines IS NULL THEN 'no_lines'
         WHEN amounts < lines THEN 'null_amount'
         WHEN balance <> 0 THEN 'unbalanced'
         WHEN NOT list_contains(accounts, debit_index) OR NOT list_contains(accounts, credit_index)
         THEN 'account_mismatch'
         ELSE 'ok' END AS status
FROM headers h FULL JOIN documents USING (doc_id)
"""

ASSET_LEDGER_TIEOUT = f"""{WITH_MAPPING}
, assets AS (
    SELECT doc_id, account_index, coalesce(sum(amount), 0) AS asset_total
    FROM ({LEDGER_REMAP_ASSETS}) WHERE doc_id IS NOT NULL AND account_index IS NOT NULL
    GROUP BY doc_id, account_index
), ledger AS (
    SELECT doc_id, result AS account_index, coalesce(sum(amount), 0) AS ledger_total
    FROM moved WHERE doc_id IN (SELECT doc_id FROM assets) AND result IS NOT NULL
    GROUP BY doc_id, result
)
SELECT doc_id, account_index, asset_total, ledger_total,
    coalesce(asset_total, 0) - coalesce(ledger_total, 0) AS difference
FROM assets FULL JOIN ledger USING (doc_id, account_index)
WHERE asset_total IS DISTINCT FROM ledger_total
"""
