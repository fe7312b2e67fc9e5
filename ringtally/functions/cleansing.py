"""Clean call attributes and client names.

The source represents missing strings as null, ``''`` or ``'-'``. Attribute and client rules
intentionally handle these differently because existing reports depend on both behaviours.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringtally.rules import RULES, Rules

UNKNOWN = "unknown"
UNASSIGNED = "unassigned"

# Tab, line feed, carriage return and no-break space, which get pasted into client names.
STRAY_CHARACTERS = "\t\n\r\N{NO-BREAK SPACE}"


def is_missing(text: Column) -> Column:
    """Check whether the text is null, empty or exactly a dash."""
    return text.isNull() | text.isin("", "-")


def default_unknown(text: Column) -> Column:
    """Replace a missing attribute with ``unknown``."""
    return F.when(is_missing(text), UNKNOWN).otherwise(text)


def default_unassigned(client: Column) -> Column:
    """Replace a dash with ``unassigned``. Null and empty client names are unchanged."""
    return F.when(client == "-", UNASSIGNED).otherwise(client)


def _relabel(text: Column, labels: Mapping[str, str]) -> Column:
    lookup = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(lookup, F.lower(text)), default_unknown(text))


def decode_constituent_type(code: Column, rules: Rules = RULES) -> Column:
    """Map a caller type code to its label, ignoring case. Other non-missing values pass through."""
    return _relabel(code, rules.caller_types)


def canonicalize_subfunction(reason: Column, rules: Rules = RULES) -> Column:
    """Map a call reason to its canonical spelling. Other non-missing values pass through."""
    return _relabel(reason, rules.subfunction_spellings)


def call_attributes(rules: Rules = RULES) -> dict[str, Column]:
    """Build the fact table's ten cleaned call attributes from the raw interval columns."""
    caller_type = F.col("ent_contactconstituenttype")
    return {
        "ent_consortium": default_unknown(F.col("ent_consortium")),
        "ent_contactconstituenttype": decode_constituent_type(caller_type, rules),
        "ent_function": default_unknown(F.col("ent_function")),
        "ent_language": default_unknown(F.col("ent_language")),
        "ent_programcd": default_unknown(F.col("ent_programcd")),
        "ent_subfunction": canonicalize_subfunction(F.col("ent_subfunction"), rules),
        "ent_marketsegment": default_unknown(F.col("cagtfn_ent_marketsegment")),
        "orx_cagaccount": default_unknown(F.col("orx_cagaccount")),
        "orx_cagcarrier": default_unknown(F.col("orx_cagcarrier")),
        "orx_caggroup": default_unknown(F.col("orx_caggroup")),
    }


def select_client(original: Column, derived: Column, use_original: Column) -> Column:
    """Select the reported client: either the call's original client or the account-derived one."""
    return default_unassigned(F.when(use_original, original).otherwise(derived))


def client_columns(
    original: Column, derived: Column, use_original: Column
) -> dict[str, Column]:
    """Build the fact table's reported, original and derived client columns, before scrubbing."""
    return {
        "ent_client": select_client(original, derived, use_original),
        "or_ent_client": default_unassigned(original),
        "cagtfn_ent_client": default_unassigned(derived),
    }


def scrub_client_names(client: Column) -> Column:
    """Remove all ``STRAY_CHARACTERS``, then trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(client, f"[{STRAY_CHARACTERS}]", ""))


def scrubbed_clients() -> dict[str, Column]:
    """Return scrubbed reported and original client columns. The derived client stays raw."""
    return {
        name: scrub_client_names(F.col(name))
        for name in ("ent_client", "or_ent_client")
    }


def client_key(client: Column) -> Column:
    """Return the client join key: the scrubbed, lowercase name, or null if it is missing."""
    name = F.lower(scrub_client_names(client))
    return F.when(~name.isin("", "-"), name)
