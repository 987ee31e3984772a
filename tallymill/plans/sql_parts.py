"""DuckDB SQL fragments shared by the query modules."""

from __future__ import annotations

# Spark's 181 default English stop words, in Spark's order.
STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
hers herself it its itself they them their theirs themselves what which who whom this that these
those am is are was were be been being have has had having do does did doing a an the and but if
or because as until while of at by for with about against between into through during before after
above below to from up down in out on off over under again further then once here there when where
why how all any both each few more most other some such no nor not only own same so than too very
s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't
couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's
would
""".split()

STOP_WORD_LIST = (
    "[" + ", ".join("'" + word.replace("'", "''") + "'" for word in STOP_WORDS) + "]"
)
WHITE_SPACE = r" \t\n\v\f\r"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def words(text: str) -> str:
    """Return SQL that tokenizes text into lowercase words, keeping only the letters a-z."""
    normalized = f"regexp_replace(lower({text}), '[^a-z{WHITE_SPACE}]', '', 'g')"
    return f"list_filter(string_split_regex({normalized}, '[{WHITE_SPACE}]'), lambda w: w <> '')"


def csv_fields(line: str) -> str:
    """Return SQL that parses a CSV line into a list of fields, with empty fields as null."""
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("([^"]|"")*"?|[^,]*)', 1),
        lambda cell: nullif(CASE WHEN starts_with(cell, '"')
            THEN replace(regexp_extract(cell, '^"(([^"]|"")*)', 1), '""', '"')
            ELSE cell END, ''))"""


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    """Return SQL that casts optionally signed digits to an integer, and anything else to null."""
    is_integer = f"regexp_full_match({text}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({text} AS {data_type}) END"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def window_start(timestamp: str, minutes: int) -> str:
    """Return SQL for the UTC start of the tumbling window containing a timestamp."""
    return (
        f"time_bucket(INTERVAL {minutes} MINUTE, make_timestamp(epoch_us({timestamp})))"
    )


def timestamp_from_millis(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC timestamp."""
    return f"make_timestamp(({millis}) * 1000)"
