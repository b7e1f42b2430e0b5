SELECT factor_name, band_no, min(value) AS low_value, max(value) AS high_value,
       sum(policy_count)::BIGINT AS policy_count, sum(nanoyears) / 1e9 AS earned_exposure,
       sum(cents) / 100 / earned_exposure AS burning_cost
FROM (
    SELECT *, (1 + 10 * (sum(nanoyears) OVER (factor ORDER BY value) - nanoyears)
                   // sum(nanoyears) OVER factor)::INT AS band_no
    FROM factor_values
    WHERE factor_name <> 'veh_power'
    WINDOW factor AS (PARTITION BY factor_name)
)
GROUP BY 1, 2
