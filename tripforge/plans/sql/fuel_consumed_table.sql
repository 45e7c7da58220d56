SELECT busId, max(fuel) - min(fuel) AS fuelConsumed FROM valid GROUP BY busId
