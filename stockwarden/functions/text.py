"""SQL expressions that normalise raw text."""

# Matches leading and trailing Unicode whitespace.
_SURROUNDING_WHITESPACE = r"(?U)^\s++|(?<!\s)\s++\z"


def full_match(text: str, pattern: str) -> str:
    """Check whether the regular expression matches the entire string."""
    return rf"{text} RLIKE r'^(?:{pattern})\z'"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, evaluating it once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def unchanged(text: str) -> str:
    """Return the expression unchanged."""
    return text


def stripped(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces.

    Most values are empty or start and end with visible ASCII. Checking for that is much cheaper than the regex.
    """
    is_trimmed = " AND ".join(
        f"{boundary} >= '!' AND {boundary} < '~'"
        for boundary in (text, f"substr({text}, -1)")
    )
    return f"IF({text} = '' OR {is_trimmed}, {text}, regexp_replace({text}, r'{_SURROUNDING_WHITESPACE}', ''))"


def normalised(text: str) -> str:
    """Trim and uppercase text so that keys match regardless of padding and case."""
    return f"upper({stripped(text)})"


def null_if_placeholder(text: str) -> str:
    """Convert ``N/A``, the source systems' placeholder for a missing id, to null. Expects normalised text."""
    return f"nullif({text}, 'N/A')"


def null_if_empty(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def null_if_empty_or_placeholder(text: str) -> str:
    """Convert empty strings and ``N/A`` (case-insensitive) to null, leaving other values unchanged."""
    return f"CASE WHEN upper({text}) NOT IN ('', 'N/A') THEN {text} END"


def boolean(text: str) -> str:
    """Parse only ``TRUE`` and ``FALSE`` as booleans; a plain cast would also accept ``Y`` and ``1``."""
    return f"CASE {text} WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END"


def batch_prefix(text: str) -> str:
    """Extract the batch prefix, e.g. ``BATCH_202407`` from ``BATCH_202407_RAW_SALES``; null without an underscore."""
    return f"CASE WHEN contains({text}, '_') THEN substring_index({text}, '_', 2) END"
