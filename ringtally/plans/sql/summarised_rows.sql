-- The daily summary of window_rows, which the enclosing statement defines.
SELECT
    row_date,
    lob,
    ent_client,
    sum(COLUMNS([
        'offered', 'offered_withconsult', 'handled', 'abandoned', 'abandoned_wait_ring',
        'answerspeed', 'talktime', 'acwtime', 'holdtime'
    ]))::BIGINT,
    sum(COLUMNS('^ans_within_'))::BIGINT,
    sum(COLUMNS(['acceptable', 'transferred', 'abncalls', 'abntime', 'slvlabns']))::BIGINT,
    sum(COLUMNS('^abnafter'))::BIGINT,
    max(COLUMNS(['maxinqueue', 'maxocwtime', 'max_abandoned_time', 'skilldatalastupdatedate'])),
    sum(COLUMNS([
        'aht_numerator', 'aht_denominator', 'hold_calls', 'ans_after_3mins',
        'offered_abr_denominator', 'abn_after_5sec', 'ans_before_300sec', 'transferred_calc',
        'abandoned_invite_time'
    ]))::BIGINT
FROM window_rows
GROUP BY row_date, lob, ent_client
