-- The 37 additive counters of an interval row, as a list of columns.
COLUMNS([
    'offered', 'handled', 'entered', 'accepted', 'accepted_thr', 'hold', 'transfer_init_agent',
    'engagementhandoff', 'abandoned', 'abandoned_invite', 'abandoned_short', 'abn_svl', 'abn_10',
    'abn_above_5', 'consult_entered', 'consult_accepted', 'consult_abandoned',
    'consult_abandoned_short', 'consult_abandoned_invite', 'ans_0_to_10', 'ans_11_to_20',
    'ans_21_to_30', 'ans_31_to_45', 'ans_46_to_60', 'ans_61_to_90', 'ans_181_to_360',
    'ans_360_and_above', 'ans_300', 'accepted_time', 'abandoned_time', 'abandoned_invite_time',
    'engage_time', 'hold_time', 'wrap_time', 'consult_rcv_warm_engage_time',
    'consult_rcv_warm_wrap_time', 'consult_rcv_warm_hold_time'
])
