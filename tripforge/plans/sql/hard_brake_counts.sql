SELECT busId, count(*) FILTER (WHERE gForce < -0.5) AS hardBrakes FROM valid GROUP BY busId
