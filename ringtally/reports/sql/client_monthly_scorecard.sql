-- Adding 0 times the other term of a rate leaves out the rows on which that term is null.
SELECT
    date_trunc('month', row_date)::DATE AS month,
    lower(ent_client) AS client,
    coalesce(sum(COLUMNS(['offered', 'handled'])), 0)::BIGINT,
    max(maxocwtime) AS longest_wait,
    sum(acceptable + 0 * offered) / nullif(greatest(sum(offered + 0 * acceptable), 0), 0)
        AS service_level,
    sum(answerspeed + 0 * handled) / nullif(greatest(sum(handled + 0 * answerspeed), 0), 0)
        AS answer_seconds,
    sum(aht_numerator + 0 * aht_denominator)
        / nullif(greatest(sum(aht_denominator + 0 * aht_numerator), 0), 0) AS handle_seconds,
    sum(abncalls + 0 * offered_abr_denominator)
        / nullif(greatest(sum(offered_abr_denominator + 0 * abncalls), 0), 0) AS abandon_rate
FROM stored_fact
GROUP BY 1, 2
