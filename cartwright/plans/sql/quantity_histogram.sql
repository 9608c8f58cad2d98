WITH v AS (SELECT quantity::DOUBLE AS v FROM clean_sales_orders WHERE quantity IS NOT NULL),
st AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20.0 AS w, count(*) AS n FROM v),
bins AS (SELECT range::INT AS bin FROM range(1, 21)),
edges AS (
    SELECT bin, lo + (bin - 1)::DOUBLE * w AS lower, lo + bin::DOUBLE * w AS upper, lo, hi FROM bins, st WHERE st.n > 0
)
SELECT e.bin, CASE WHEN e.hi = e.lo THEN e.lo ELSE e.lower END AS lower, CASE WHEN e.hi = e.lo THEN e.hi ELSE e.upper END AS upper,
       count(v.v)::BIGINT AS n
FROM edges e LEFT JOIN v
  ON (e.hi = e.lo) OR (v.v >= e.lower AND (v.v < e.upper OR (e.bin = 20 AND v.v <= e.hi)))
WHERE e.hi > e.lo OR e.bin = 1
GROUP BY e.bin, e.lower, e.upper, e.lo, e.hi
