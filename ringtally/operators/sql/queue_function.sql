SELECT
    vq_name,
    ent_function,
    coalesce(
        list_filter(
            ['pharmhelpdesk', 'consultpharm', 'custsrvc', 'priorauthmember', 'priorauth',
             'homedelivery', 'specialty'],
            lambda word: contains(lower(left(vq_name, greatest(length(vq_name) - 4, 0))), word)
        )[1],
        ent_function
    ) AS ent_function_vq,
    interval_rows
FROM (SELECT vq_name, ent_function, count(*) AS interval_rows FROM queue_interval GROUP BY ALL)
