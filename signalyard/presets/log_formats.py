"""Log line formats for fourteen common services."""

from signalyard.operators.log_formats import LogFormat

# Shared regex fragments. A log level at the start of a pattern is anchored to the start of a word,
# which finds the same matches in linear time.
_TIME_PATTERN = r"(?P<message_time>\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:[.,]\d+)?(?:Z|[+-]\d\d:?\d\d)?)"
_LEVEL_PATTERN = r"(?P<log_level>[A-Za-z]+)"
_TRACE_LEVEL_PATTERN = r"(?P<trace_level>[A-Za-z]+)"
_WORD_START_PATTERN = r"(?<![A-Za-z])"
_DAY_PATTERN = r"\d{1,2}"
_MONTH_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_YEAR_PATTERN = r"\d{4}"
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d"
_MESSAGE_PATTERN = r"(?P<message>.*)"

# Continuation lines of multiline events: stack trace frames and causes, and report bodies.
STACK_TRACE_LINE_PATTERN = r"^(?:\s|Caused by:)"
REPORT_BODY_LINE_PATTERN = r"^(?!=)"

LOG_FORMATS = (
    LogFormat(
        "kafka-connector",
        (rf"\[{_TIME_PATTERN}\] {_LEVEL_PATTERN} {_MESSAGE_PATTERN}",),
        continuation=STACK_TRACE_LINE_PATTERN,
    ),
    LogFormat(
        "rabbitmq",
        (
            rf"={_LEVEL_PATTERN} REPORT=+ {_DAY_PATTERN}-{_MONTH_PATTERN}-{_YEAR_PATTERN}::{_TIME_OF_DAY_PATTERN} ==={_MESSAGE_PATTERN}",
        ),
        continuation=REPORT_BODY_LINE_PATTERN,
    ),
    LogFormat(
        "redis",
        (
            rf"{_DAY_PATTERN} {_MONTH_PATTERN} {_TIME_OF_DAY_PATTERN}(?:[.,]\d+)? \* {_MESSAGE_PATTERN}",
        ),
    ),
    LogFormat(
        "zookeeper",
        (
            rf"{_TIME_PATTERN} \[myid:(?P<myid>\d+)\] - {_LEVEL_PATTERN} +\[(?P<thread>.*)\] - {_MESSAGE_PATTERN}",
        ),
        continuation=STACK_TRACE_LINE_PATTERN,
    ),
    LogFormat(
        "grafana",
        (rf't={_TIME_PATTERN} lvl={_LEVEL_PATTERN} msg="{_MESSAGE_PATTERN}"',),
    ),
    LogFormat(
        "prometheus",
        (rf'time="{_TIME_PATTERN}" level={_LEVEL_PATTERN} msg="{_MESSAGE_PATTERN}"',),
    ),
    LogFormat(
        "kafka",
        (
            rf"\[{_TIME_PATTERN}\] {_LEVEL_PATTERN} \[(?P<source>.*)\]: {_MESSAGE_PATTERN} \((?P<class>.*)\)",
        ),
        names_app=False,
    ),
    LogFormat(
        "zeppelin",
        (
            rf"{_WORD_START_PATTERN}{_TRACE_LEVEL_PATTERN} \[{_TIME_PATTERN}\] "
            rf"\(\{{(?P<thread>.*)\}} (?P<source>.*)\) - {_MESSAGE_PATTERN}",
        ),
        names_app=False,
    ),
    LogFormat(
        "spark",
        (rf"\[{_TRACE_LEVEL_PATTERN}\] {_TIME_PATTERN} {_MESSAGE_PATTERN}",),
        strict=True,
        names_app=False,
    ),
    LogFormat(
        "cassandra",
        (
            rf"{_WORD_START_PATTERN}{_LEVEL_PATTERN}  ?\[(?P<thread>.*)\] {_TIME_PATTERN} {_MESSAGE_PATTERN}",
        ),
        strict=True,
        continuation=STACK_TRACE_LINE_PATTERN,
    ),
    LogFormat(
        "mariadb",
        (
            rf"^(?P<log_date>\d+)\s+(?P<log_time>\S+)\s+{_MESSAGE_PATTERN}",
            rf"\[(?P<severity>\S+)\] {_MESSAGE_PATTERN}",
            rf"\s(?P<severity>\S+) {_MESSAGE_PATTERN}",
        ),
        names_app=False,
    ),
    LogFormat(
        "mongodb",
        (
            rf"{_TIME_PATTERN} (?P<severity>\w) (?P<component>\w+|-)\s*"
            rf"(?P<has_context>\[(?P<context>.*?)\])? {_MESSAGE_PATTERN}",
        ),
        strict=True,
    ),
    LogFormat(
        "fission",
        (
            rf'\{{"log": "{_MESSAGE_PATTERN}", "stream": "(?P<stream>\w+)", "time": "{_TIME_PATTERN}"\}}',
        ),
        strict=True,
        names_app=False,
    ),
    LogFormat(
        "vernemq", (rf"{_TIME_PATTERN} \[{_LEVEL_PATTERN}\] {_MESSAGE_PATTERN}",)
    ),
)


def get_formats_by_name(*names: str) -> list[LogFormat]:
    """Return the built-in log formats with the given names."""
    formats_by_name = {log_format.name: log_format for log_format in LOG_FORMATS}
    return [formats_by_name[name] for name in names]
