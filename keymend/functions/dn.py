"""Taking apart distinguished names such as ``CN=Doe\\, Jo,OU=Roads,DC=example,DC=org``.

With ``escaped=False`` the functions cut at any comma, as the published people views always have.
With ``escaped=True`` a backslash protects the character after it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    instr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    substr,
    transform,
)

from keymend.functions.columns import ColumnOrName, as_column
from keymend.functions.text import char_index, substring_sql

# Matches up to the next unescaped comma. Possessive quantifiers avoid a stack overflow on long DNs.
_COMPONENT_PATTERN = r"(?:[^,\\]++|\\.?+)*+"


def is_within(dn: ColumnOrName, base_dn: str) -> Column:
    """Check whether the DN is the base DN or one of its descendants, ignoring case."""
    return concat(lit(","), lower(dn)).endswith("," + base_dn.lower())


def dn_components(dn: ColumnOrName) -> Column:
    """Split a DN on unescaped commas and return the raw components."""
    return regexp_extract_all(concat(lit(","), dn), lit(f"(?s),({_COMPONENT_PATTERN})"))


def dn_containers(dn: ColumnOrName) -> Column:
    """Return the ancestor DNs (the suffix after each unescaped comma), from parent to root."""
    return regexp_extract_all(dn, lit(rf"(?s)\G{_COMPONENT_PATTERN},(?=(.*))"))


def component_value(component: Column) -> Column:
    """Return the unescaped value after a component's first ``=``, or null if it has no ``=``."""
    value = get(split(component, "=", 2), 1)
    return regexp_replace(value, r"(?s)\\(.)", "$1")


def values_of_type(components: ColumnOrName, attribute_type: str) -> Column:
    """Return the component values for an attribute type such as ``OU``, preserving order."""
    prefix = attribute_type.lower() + "="
    matches = F.filter(
        components, lambda component: lower(component).startswith(prefix)
    )
    return transform(matches, component_value)


def dn_parent(dn: ColumnOrName, escaped: bool = False) -> Column:
    """Return the parent DN (the text after the first comma) with trailing spaces trimmed.

    A DN with no comma returns itself if ``escaped=False`` and null if ``escaped=True``.
    """
    if escaped:
        return rtrim(get(dn_containers(dn), 0))
    return rtrim(substr(as_column(dn), instr(dn, ",") + 1))


def dn_common_name(dn: ColumnOrName, escaped: bool = False) -> Column:
    """Extract the entry's common name.

    With ``escaped=False`` this is the text between ``CN=`` and the first ``,OU``, or null if the
    entry is not in an organizational unit.
    """
    if escaped:
        return component_value(get(dn_components(dn), 0))
    return substring_sql(dn, instr(dn, "=") + 1, char_index(",OU", dn) - len("CN=,"))
