-- The books span five development years, and an older loss adds more. Headings are padded only to sort them.
-- uses: loss_triangle
SELECT loss_year, COLUMNS('^0*(\d+)$') AS 'year_\1'
FROM (
    PIVOT (
        SELECT loss_year, development_year, settled_total FROM loss_triangle
        UNION ALL
        SELECT NULL, unnest(range(greatest(max(development_year) + 1, 5))), NULL FROM loss_triangle
    )
    ON lpad(development_year::VARCHAR, 4, '0') USING max(settled_total) GROUP BY loss_year
)
WHERE loss_year IS NOT NULL
