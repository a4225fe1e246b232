WITH RECURSIVE followed AS (
    FROM ticker_changes
    WHERE new_symbol <> old_symbol
    QUALIFY row_number() OVER (PARTITION BY old_symbol ORDER BY changed_on DESC NULLS LAST, new_symbol DESC) = 1
),
walks AS (
    SELECT old_symbol AS origin, new_symbol AS reached, [old_symbol] AS visited FROM followed
    UNION ALL
    SELECT origin, new_symbol, list_append(visited, reached)
    FROM walks JOIN followed ON old_symbol = reached
    WHERE NOT list_contains(visited, reached)
),
ended AS (FROM walks WHERE reached NOT IN (SELECT old_symbol FROM followed))
SELECT old_symbol, reached AS current_symbol, len(visited)::INTEGER AS hops, reached IS NULL AS in_loop
FROM followed LEFT JOIN ended ON origin = old_symbol
