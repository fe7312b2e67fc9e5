-- The fact rows of the days in refresh_plan, from rolled: the daily rollup with its abandoned calls
-- and consultations as lost and lost_consults. The enclosing statement defines both.
WITH planned AS (
    SELECT
        rolled.*,
        use_original_client,
        as_of >= DATE '2020-01-01' AS newer,
        if(newer, accepted + lost, entered - abandoned_short) AS calls,
        if(newer, consult_accepted + lost_consults, consult_entered - consult_abandoned_short)
            AS consults,
        if(ent_client = '-', 'unassigned', ent_client) AS original,
        if(cagtfn_ent_client = '-', 'unassigned', cagtfn_ent_client) AS derived,
        if(COLUMNS('^(ent_|orx_|cagtfn_).*') NOT IN ('', '-'), COLUMNS('^(ent_|orx_|cagtfn_).*'),
            'unknown') AS 'known_\0'
    FROM rolled
    JOIN refresh_plan ON row_date BETWEEN first_day AND last_day
    WHERE NOT regexp_matches(lower(vq_name), 'xf|sharedivr')
       OR contains(lower(vq_name), 'xfr') AND EXISTS (
            FROM queue_attributes AS version
            WHERE version.vq_name = rolled.vq_name
              AND contains(lower(level_1), 'rx')
              AND row_expiration_dt >= as_of
       )
),
fact_rows AS (
    SELECT
        'vq_call_metrics' AS metrictype,
        p.row_date,
        lobs.lob,
        p.vq_name,
        if(use_original_client, original, derived) AS ent_client,
        original AS or_ent_client,
        derived AS cagtfn_ent_client,
        known_ent_consortium AS ent_consortium,
        coalesce(label, known_ent_contactconstituenttype) AS ent_contactconstituenttype,
        known_ent_function AS ent_function,
        known_ent_language AS ent_language,
        known_ent_programcd AS ent_programcd,
        if(lower(ent_subfunction) = 'benefitseligibility', 'benefitsandeligibility',
            known_ent_subfunction) AS ent_subfunction,
        known_cagtfn_ent_marketsegment AS ent_marketsegment,
        known_orx_cagaccount AS orx_cagaccount,
        known_orx_cagcarrier AS orx_cagcarrier,
        known_orx_caggroup AS orx_caggroup,
        calls AS offered,
        calls + consults AS offered_withconsult,
        accepted AS handled,
        lost AS abandoned,
        abandoned_invite AS abandoned_wait_ring,
        accepted_time AS answerspeed,
        engage_time + if(newer, consult_rcv_warm_engage_time, 0) AS talktime,
        wrap_time + if(newer, consult_rcv_warm_wrap_time, 0) AS acwtime,
        hold_time + if(newer, consult_rcv_warm_hold_time, 0) AS holdtime,
        ans_0_to_10 AS ans_within_10sec,
        NULL::BIGINT AS ans_within_15sec,
        ans_within_10sec + ans_11_to_20 AS ans_within_20sec,
        NULL::BIGINT AS ans_within_25sec,
        ans_within_20sec + ans_21_to_30 AS ans_within_30sec,
        NULL::BIGINT AS ans_within_35sec,
        NULL::BIGINT AS ans_within_40sec,
        NULL::BIGINT AS ans_within_45sec,
        NULL::BIGINT AS ans_within_50sec,
        NULL::BIGINT AS ans_within_55sec,
        ans_within_30sec + ans_31_to_45 + ans_46_to_60 AS ans_within_60sec,
        ans_within_60sec + ans_61_to_90 AS ans_within_90sec,
        accepted_thr AS acceptable,
        transfer_init_agent AS transferred,
        lost AS abncalls,
        abandoned_time AS abntime,
        abn_svl AS slvlabns,
        abn_10 AS abnafter10sec,
        NULL::BIGINT AS abnafter20sec,
        NULL::BIGINT AS abnafter30sec,
        NULL::BIGINT AS maxinqueue,
        max_accepted_time AS maxocwtime,
        max_abandoned_time,
        (SELECT max(row_date) FROM queue_interval) AS skilldatalastupdatedate,
        engage_time + consult_rcv_warm_engage_time + wrap_time + consult_rcv_warm_wrap_time
            + hold_time + consult_rcv_warm_hold_time AS aht_numerator,
        accepted AS aht_denominator,
        hold AS hold_calls,
        ans_181_to_360 + ans_360_and_above AS ans_after_3mins,
        calls AS offered_abr_denominator,
        abn_above_5 AS abn_after_5sec,
        ans_300 AS ans_before_300sec,
        p.ent_sector,
        ent_function_vq,
        engagementhandoff AS transferred_calc,
        abandoned_invite_time,
        callcenter_segment
    FROM planned AS p
    JOIN (${queue_day_lob}) AS lobs
      ON lobs.row_date = p.row_date
     AND lobs.vq_name = p.vq_name
     AND lobs.ent_sector IS NOT DISTINCT FROM p.ent_sector
    JOIN (${queue_function}) AS functions
      ON functions.vq_name = p.vq_name
     AND functions.ent_function IS NOT DISTINCT FROM p.ent_function
    LEFT JOIN (${caller_type_labels}) ON code = lower(p.ent_contactconstituenttype)
    WHERE calls > 0
)
SELECT * REPLACE (
    trim(regexp_replace(ent_client, '[\t\n\r\xA0]', '', 'g'), ' ') AS ent_client,
    trim(regexp_replace(or_ent_client, '[\t\n\r\xA0]', '', 'g'), ' ') AS or_ent_client
)
FROM (${collapsed_rows})
