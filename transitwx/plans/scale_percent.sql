-- Measures of each reading in percent.
SELECT _id, precipProbability * 100.0 AS precip_proba_scaled, precipIntensity * 100.0 AS precip_inten_scaled,
       humidity * 100.0 AS humidity_scaled
FROM weather_obs
