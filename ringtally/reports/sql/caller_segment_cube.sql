SELECT
    grouping(lob, ent_language, ent_contactconstituenttype, ent_marketsegment)::INTEGER AS totalled,
    lob, ent_language, ent_contactconstituenttype, ent_marketsegment,
    sum(offered)::BIGINT AS offered,
    sum(acceptable) / nullif(greatest(sum(offered) FILTER (acceptable IS NOT NULL), 0), 0)
        AS service_level,
    count(DISTINCT lower(ent_client)) AS client_count
FROM stored_fact
GROUP BY CUBE (lob, ent_language, ent_contactconstituenttype, ent_marketsegment)
HAVING count(*) > 0
