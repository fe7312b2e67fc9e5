WITH raw AS (
    SELECT
        ent_consortium, ent_contactconstituenttype, ent_function, ent_language, ent_programcd,
        ent_subfunction, cagtfn_ent_marketsegment AS ent_marketsegment,
        orx_cagaccount, orx_cagcarrier, orx_caggroup
    FROM queue_interval
),
defaulted AS (
    SELECT if(COLUMNS(*) NOT IN ('', '-'), COLUMNS(*), 'unknown') FROM raw
),
decoded AS (
    SELECT defaulted.* REPLACE (
        coalesce(label, ent_contactconstituenttype) AS ent_contactconstituenttype,
        if(lower(ent_subfunction) = 'benefitseligibility', 'benefitsandeligibility',
            ent_subfunction) AS ent_subfunction
    )
    FROM defaulted
    LEFT JOIN (${caller_type_labels}) ON code = lower(ent_contactconstituenttype)
)
SELECT *, count(*) AS interval_rows FROM decoded GROUP BY ALL
