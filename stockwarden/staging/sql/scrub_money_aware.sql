WITH pieces AS (
    SELECT
        *,
        regexp_extract(
            regexp_replace(raw_text, '[^0-9.,-]', '', 'g'), '^(?:(.*)([.,]))?([^.,]*)$', ['head', 'mark', 'tail']
        ) AS piece
    FROM scrub_money
), rewritten AS (
    SELECT
        *,
        translate(piece.head, '.,', '') || if(contains(piece.head, piece.mark), '', '.') || piece.tail AS plain_text
    FROM pieces
)
SELECT
    raw_text,
    value_count,
    read_decimal(plain_text) AS amount,
    read_decimal(plain_text) IS NOT NULL AND rewritten.amount IS NULL AS rescued
FROM rewritten
