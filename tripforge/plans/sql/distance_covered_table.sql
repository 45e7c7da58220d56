SELECT busId,
       CASE WHEN first(mileage ORDER BY seq) IS NULL AND last(mileage ORDER BY seq) IS NULL THEN NULL
            WHEN first(mileage ORDER BY seq) IS NULL OR last(mileage ORDER BY seq) IS NULL THEN 0.0
            ELSE last(mileage ORDER BY seq) - first(mileage ORDER BY seq) END AS distanceCovered
FROM filled GROUP BY busId
