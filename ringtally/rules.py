"""Business rules: cut-over dates and the lookup tables that classify and label calls.

Every operator and job takes a :class:`Rules` and defaults to :data:`RULES`. To override a rule,
pass ``dataclasses.replace(RULES, ...)``. Strings are lower case and match case-insensitively.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

CUSTOMER_SERVICE = "custservc"

# Wildcard that matches any value, provided the level is populated.
ANY_VALUE = ("*",)


@dataclass(frozen=True)
class LobRule:
    """Assigns ``bucket`` to queue versions whose levels each match one of the listed values.

    A level with no listed values is not checked.
    """

    bucket: str
    level_1: tuple[str, ...]
    level_2: tuple[str, ...] = ()
    level_3: tuple[str, ...] = ()
    level_4: tuple[str, ...] = ()


# Line-of-business rules before the hierarchy cut-over. First match wins.
LEGACY_LOB_RULES = (
    LobRule(
        "pharmacy consultants", ("rx hdp customer service",), level_2=("consulting rx",)
    ),
    LobRule(CUSTOMER_SERVICE, ("rx hdp customer service",), level_2=ANY_VALUE),
    LobRule("prior authorization", ("rx prior authorization",)),
    LobRule("pharmacy help desk", ("rx pharmacy help desk",)),
    LobRule("specialty", ("rx specialty",)),
)

# Line-of-business rules from the hierarchy cut-over onwards. First match wins.
CURRENT_LOB_RULES = (
    LobRule(
        "pharmacy consultants",
        level_1=("rx hdp customer service", "rx home delivery pharmacy"),
        level_2=("assist & consult", "consulting pharmacist"),
        level_3=("rph",),
    ),
    LobRule(
        "assist & escalation",
        level_1=("rx hdp customer service",),
        level_2=("assist & consult",),
        level_3=ANY_VALUE,
    ),
    LobRule(
        "assist & escalation",
        level_1=("rx hdp customer service",),
        level_2=("assist & escalation",),
        level_3=("assist", "escalation"),
    ),
    LobRule(
        "assist & escalation",
        level_1=("rx hdp customer service",),
        level_3=("assist & escalation",),
        level_4=("assist", "escalation"),
    ),
    LobRule(
        "assist & escalation",
        level_1=("rx pbm customer service", "rx pharmacy customer service"),
        level_2=("assist & escalation",),
        level_3=("assist_domestic", "escalation_domestic"),
    ),
    LobRule(
        "home delivery pharmacy",
        ("rx home delivery pharmacy",),
        level_3=("capital rx",),
    ),
    LobRule(
        CUSTOMER_SERVICE,
        level_1=(
            "rx hdp customer service",
            "rx pbm customer service",
            "rx pharmacy customer service",
            "rx prior auth member",
            "rx pbm prior auth member",
        ),
    ),
    LobRule(
        "pharmacy help desk", ("rx pharmacy help desk", "rx pbm pharmacy help desk")
    ),
    LobRule("prior authorization", ("rx prior authorization",)),
    LobRule("specialty", ("rx specialty",)),
)

# Keywords in a queue name that identify its function, in priority order.
FUNCTION_WORDS = (
    "pharmhelpdesk",
    "consultpharm",
    "custsrvc",
    "priorauthmember",
    "priorauth",
    "homedelivery",
    "specialty",
)

# Maps caller type codes to reporting labels.
CALLER_TYPES = {
    "ph": "pharmacy",
    "pharmacist": "pharmacy",
    "rx": "pharmacy",
    "mm": "member",
    "pb": "platinum broker",
    "pv": "provider",
    "en": "enrollee",
    "ms": "manager/supervisor",
    "ba": "administrator",
    "na": "unknown/other",
    "ep": "employee",
    "rp": "representative",
    "nm": "notamember",
    "fc": "facility/ancillary",
    "hs": "hospital",
}

# Maps alternative spellings of call reasons to their canonical form.
SUBFUNCTION_SPELLINGS = {"benefitseligibility": "benefitsandeligibility"}

# Calls abandoned while waiting, plus, from the cut-over on, those abandoned while ringing.
ABANDON_SQL_TEMPLATE = "IF({day} >= {cutover}, {waiting} + {ringing}, {waiting})"


@dataclass(frozen=True)
class Rules:
    """A consistent set of business rules. A cut-over is the first day a new definition applies.

    Attributes:
        offered_cutover: Offered calls become answered plus abandoned calls. Compared with the
            start of the refresh window, so that one refresh never mixes the two formulas.
        warm_consult_cutover: Handle times include warm consultations. Also compared with the
            start of the refresh window.
        hierarchy_cutover: The organisation was restructured. Compared with a queue version's
            effective date, regardless of when the version expires.
        ringing_cutover: Calls dropped while an agent's phone rings count as abandoned. Compared
            with the call date.
        abandon_rule: SQL template for abandoned calls and consultations, with placeholders for the
            ``{waiting}`` and ``{ringing}`` counts, the ``{day}`` and the ringing ``{cutover}``.
        agent_help_word: Queues whose name contains this serve agents and get no line of business.
        excluded_name_parts: Queues whose name contains any are excluded to avoid double counting.
        excepted_name_part: Queues whose name contains this are exempt from exclusion while they
            belong to an organisation whose name contains ``excepted_organisation_part``.
    """

    offered_cutover: date = date(2020, 1, 1)
    warm_consult_cutover: date = date(2020, 1, 1)
    hierarchy_cutover: date = date(2020, 5, 24)
    ringing_cutover: date = date(2022, 7, 1)
    abandon_rule: str = ABANDON_SQL_TEMPLATE

    agent_help_word: str = "assist"
    excluded_name_parts: tuple[str, ...] = ("xf", "sharedivr")
    excepted_name_part: str = "xfr"
    excepted_organisation_part: str = "rx"

    legacy_lobs: tuple[LobRule, ...] = LEGACY_LOB_RULES
    current_lobs: tuple[LobRule, ...] = CURRENT_LOB_RULES
    function_words: tuple[str, ...] = FUNCTION_WORDS
    caller_types: Mapping[str, str] = field(default_factory=CALLER_TYPES.copy)
    subfunction_spellings: Mapping[str, str] = field(
        default_factory=SUBFUNCTION_SPELLINGS.copy
    )

    @property
    def lob_buckets(self) -> list[str]:
        """All distinct line-of-business buckets, in alphabetical order."""
        return sorted({rule.bucket for rule in self.legacy_lobs + self.current_lobs})


RULES = Rules()
