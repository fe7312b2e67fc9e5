-- Adding 0 times the other term of a rate leaves out the rows on which that term is null.
SELECT
    date_trunc('quarter', row_date)::DATE AS quarter,
    ent_function_vq,
    ent_subfunction,
    coalesce(sum(handled), 0)::BIGINT AS handled,
    sum(transferred + 0 * handled) / nullif(greatest(sum(handled + 0 * transferred), 0), 0)
        AS transfer_rate,
    sum(transferred_calc + 0 * handled)
        / nullif(greatest(sum(handled + 0 * transferred_calc), 0), 0) AS handoff_rate,
    sum(hold_calls + 0 * handled) / nullif(greatest(sum(handled + 0 * hold_calls), 0), 0)
        AS hold_rate,
    sum(ans_after_3mins + 0 * handled)
        / nullif(greatest(sum(handled + 0 * ans_after_3mins), 0), 0) AS long_wait_rate,
    sum(offered_withconsult + 0 * offered)
        / nullif(greatest(sum(offered + 0 * offered_withconsult), 0), 0) AS consult_factor
FROM stored_fact
GROUP BY 1, 2, 3
