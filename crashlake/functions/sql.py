"""Building blocks of the DuckDB statements that restate the jobs, so that tests have a second opinion."""

_SPACE = r"[ \t-\r\x{85}\p{Z}]"


def trimmed(text: str) -> str:
    """The text without surrounding Unicode white space."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def integer(text: str, data_type: str = "INTEGER") -> str:
    """The text as an integer of that type, null if unreadable."""
    return f"try_cast(regexp_extract({text}, '^{_SPACE}*([+-]?[0-9]+){_SPACE}*$', 1) AS {data_type})"


def integers(data_type: str, names: str) -> str:
    """A select list that reads each of the blank-separated columns as an integer."""
    return ", ".join(f"{integer(name, data_type)} AS {name}" for name in names.split())


def decimal(text: str) -> str:
    """The text as a finite number with a point or a comma, null if unreadable."""
    pattern = (
        f"^{_SPACE}*([+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?){_SPACE}*$"
    )
    number = (
        f"try_cast(replace(regexp_extract({text}, '{pattern}', 1), ',', '.') AS DOUBLE)"
    )
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def safe_divide(part: str, whole: str, otherwise: str = "NULL") -> str:
    """A fraction with a stated value for a zero divisor."""
    return f"coalesce(({part})::DOUBLE / nullif({whole}, 0), {otherwise})"
