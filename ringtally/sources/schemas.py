"""Schemas for every table that the library reads or maintains."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


def names_of_type(
    columns: Iterable[StructField], data_type: DataType
) -> tuple[str, ...]:
    """Return the names of the fields with the given type."""
    return tuple(field.name for field in columns if field.dataType == data_type)


# Key columns that identify an interval row within a half hour.
_INTERVAL_KEY_FIELDS = [
    *fields(DateType(), "row_date"),
    *fields(
        StringType(), "lob", "vq_name", "ent_client", "ent_clienttype", "ent_tfntype"
    ),
    *fields(StringType(), "ent_toaddress", "cagtfn_ent_client", "ent_consortium"),
    *fields(StringType(), "ent_contactconstituenttype", "ent_function", "ent_language"),
    *fields(StringType(), "ent_programcd", "ent_subfunction"),
    *fields(StringType(), "orx_cagaccount", "orx_cagcarrier", "orx_caggroup"),
    *fields(
        StringType(), "ent_sector", "cagtfn_ent_marketsegment", "interaction_type_code"
    ),
    *fields(LongType(), "interaction_type_sk"),
    *fields(StringType(), "ent_offshorerestrictflag", "media_name"),
    *fields(LongType(), "group_combination_key"),
    *fields(StringType(), "interaction_subtype_code"),
]
INTERVAL_KEYS = tuple(field.name for field in _INTERVAL_KEY_FIELDS)

# Carrier, account and group: the composite key for a client's finest grain.
CLIENT_GROUP = ("orx_cagcarrier", "orx_cagaccount", "orx_caggroup")

# Disjoint bands of answered calls by wait time in seconds. There is no 91-180 band.
ANSWER_BANDS = (
    "ans_0_to_10",
    "ans_11_to_20",
    "ans_21_to_30",
    "ans_31_to_45",
    "ans_46_to_60",
    "ans_61_to_90",
    "ans_181_to_360",
    "ans_360_and_above",
)
SUMMED_COUNTERS = (
    "offered",
    "handled",
    "entered",
    "accepted",
    "accepted_thr",
    "hold",
    "transfer_init_agent",
    "engagementhandoff",
    "abandoned",
    "abandoned_invite",
    "abandoned_short",
    "abn_svl",
    "abn_10",
    "abn_above_5",
    "consult_entered",
    "consult_accepted",
    "consult_abandoned",
    "consult_abandoned_short",
    "consult_abandoned_invite",
    *ANSWER_BANDS,
    "ans_300",
    "accepted_time",
    "abandoned_time",
    "abandoned_invite_time",
    "engage_time",
    "hold_time",
    "wrap_time",
    "consult_rcv_warm_engage_time",
    "consult_rcv_warm_wrap_time",
    "consult_rcv_warm_hold_time",
)
PEAK_COUNTERS = ("max_abandoned_time", "max_accepted_time")
COUNTERS = SUMMED_COUNTERS + PEAK_COUNTERS

# Event time (start of the half hour) and ingestion time. A plain refresh needs neither.
INTERVAL_TIMES = ("interval_start", "loaded_at")

QUEUE_INTERVAL_SCHEMA = StructType(
    [
        *_INTERVAL_KEY_FIELDS,
        *fields(LongType(), *COUNTERS),
        *fields(TimestampNTZType(), *INTERVAL_TIMES),
    ]
)

LEVELS = ("level_1", "level_2", "level_3", "level_4")

QUEUE_ATTRIBUTES_SCHEMA = StructType(
    [
        *fields(StringType(), "vq_name", *LEVELS),
        *fields(DateType(), "row_effective_dt", "row_expiration_dt"),
        *fields(IntegerType(), "included_in_executive_reporting"),
    ]
)

QUEUE_CHANGES_SCHEMA = StructType(
    [
        *fields(LongType(), "change_id"),
        *fields(StringType(), "vq_name"),
        *fields(DateType(), "change_date"),
        *fields(StringType(), "change_type", *LEVELS),
        *fields(IntegerType(), "included_in_executive_reporting"),
    ]
)

REFRESH_REQUESTS_SCHEMA = StructType(
    [
        *fields(LongType(), "request_id"),
        *fields(DateType(), "start_date", "end_date"),
        *fields(IntegerType(), "use_original_client"),
    ]
)

QUEUE_THRESHOLDS_SCHEMA = StructType(
    [*fields(StringType(), "vq_name"), *fields(LongType(), "threshold_seconds")]
)

# Maps legacy to current names for the columns counting calls answered within N seconds.
WAIT_COLUMN_RENAMES = {
    f"{limit}Sec": f"ans_within_{limit}sec" for limit in (*range(10, 65, 5), 90)
}

DAILY_FACT_SCHEMA = StructType(
    [
        *fields(StringType(), "metrictype"),
        *fields(DateType(), "row_date"),
        *fields(
            StringType(),
            "lob",
            "vq_name",
            "ent_client",
            "or_ent_client",
            "cagtfn_ent_client",
        ),
        *fields(
            StringType(), "ent_consortium", "ent_contactconstituenttype", "ent_function"
        ),
        *fields(StringType(), "ent_language", "ent_programcd", "ent_subfunction"),
        *fields(StringType(), "ent_marketsegment"),
        *fields(StringType(), "orx_cagaccount", "orx_cagcarrier", "orx_caggroup"),
        *fields(LongType(), "offered", "offered_withconsult", "handled"),
        *fields(LongType(), "abandoned", "abandoned_wait_ring"),
        *fields(LongType(), "answerspeed", "talktime", "acwtime", "holdtime"),
        *fields(LongType(), *WAIT_COLUMN_RENAMES.values()),
        *fields(
            LongType(), "acceptable", "transferred", "abncalls", "abntime", "slvlabns"
        ),
        *fields(LongType(), "abnafter10sec", "abnafter20sec", "abnafter30sec"),
        *fields(LongType(), "maxinqueue", "maxocwtime", "max_abandoned_time"),
        *fields(DateType(), "skilldatalastupdatedate"),
        *fields(
            LongType(),
            "aht_numerator",
            "aht_denominator",
            "hold_calls",
            "ans_after_3mins",
        ),
        *fields(
            LongType(), "offered_abr_denominator", "abn_after_5sec", "ans_before_300sec"
        ),
        *fields(StringType(), "ent_sector", "ent_function_vq"),
        *fields(LongType(), "transferred_calc", "abandoned_invite_time"),
        *fields(StringType(), "callcenter_segment"),
    ]
)

# Fact measures that this source cannot populate, retained for existing downstream consumers.
PLACEHOLDER_MEASURES = (
    *[f"ans_within_{limit}sec" for limit in (15, 25, 35, 40, 45, 50, 55)],
    "abnafter20sec",
    "abnafter30sec",
    "maxinqueue",
)

SUMMARY_KEYS = ("row_date", "lob", "ent_client")
PEAK_MEASURES = (
    "maxinqueue",
    "maxocwtime",
    "max_abandoned_time",
    "skilldatalastupdatedate",
)
SUMMED_MEASURES = tuple(
    name
    for name in names_of_type(DAILY_FACT_SCHEMA, LongType())
    if name not in PEAK_MEASURES
)

DAILY_SUMMARY_SCHEMA = StructType(
    [
        field
        for field in DAILY_FACT_SCHEMA
        if field.name in SUMMARY_KEYS + SUMMED_MEASURES + PEAK_MEASURES
    ]
)
