"""The read-only SQL entry point.

It guards against mistakes, such as a generated statement that would drop a view. It is not a
security boundary: a query can still read whatever the session can.
"""

import re
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parapet.functions.spatial_sql import register_spatial_functions

MAX_ROWS = 1000
QUERY_KEYWORDS = ("SELECT", "WITH")
CATALOG_KEYWORDS = ("SHOW", "DESCRIBE", "DESC")

_QUOTE_OR_COMMENT = re.compile(
    r"""(?P<quote>\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`)|--(?:\\\n|[^\r\n])*|/\*""",
    re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*(?!\+)|\*/")
# Matches nodes in a parsed or analysed plan's JSON that can execute external code.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(?:ScriptTransformation|CallMethodViaReflection|TryReflect)"'
    r'|"nameParts":"\[(?:[^"]*, )?(?:try_reflect|reflect|java_method)\]"',
    re.IGNORECASE,
)


class RefusedStatementError(ValueError):
    """Raised when the SQL text is not a single read-only statement."""


class QueryResult(NamedTuple):
    """A statement's outcome ('ok', 'refused' or 'failed'), with the query's row count or the error message."""

    outcome: str
    row_count: int | None = None
    reason: str | None = None


def _mask_quotes_and_comments(text: str) -> str:
    """Replace comments with spaces and quoted text with ``?``, preserving character offsets."""
    parts, pos = [], 0
    while match := _QUOTE_OR_COMMENT.search(text, pos):
        end, depth = match.end(), int(match[0] == "/*")
        while depth and (delimiter := _COMMENT_DELIMITER.search(text, end)):
            end = delimiter.end()
            depth = depth + (1 if delimiter[0] == "/*" else -1)
        end = len(text) if depth else end
        parts += [
            text[pos : match.start()],
            ("?" if match["quote"] else " ") * (end - match.start()),
        ]
        pos = end
    return "".join(parts) + text[pos:]


def _reject_external_code(plan) -> None:
    if _EXTERNAL_CODE_PATTERN.search(plan.toJSON()):
        raise RefusedStatementError("A query may not run scripts or call Java methods")


class ReadOnlySql:
    """Runs user SQL with the spatial functions registered, silently truncating each result to ``max_rows``."""

    def __init__(self, spark: SparkSession, max_rows: int = MAX_ROWS):
        register_spatial_functions(spark)
        self.spark, self.max_rows = spark, max_rows
        self._parser = spark._jsparkSession.sessionState().sqlParser()

    def run(self, text: str | None) -> DataFrame:
        """Return the row-limited result. Rejected SQL raises ``RefusedStatementError`` before any of it executes."""
        return self._result(self._check(text)[0])

    def answer(self, text: str | None) -> QueryResult:
        """Execute the statement to completion and return its outcome instead of raising."""
        try:
            statement, is_query = self._check(text)
            result = self._result(statement)
            observation = Observation()
            # Evaluate every column in the JVM, since some Spark values have no Python representation.
            renamed_df = result.toDF(
                *(f"column_{i}" for i in range(len(result._jdf.columns())))
            )
            renamed_df.observe(observation, F.count("*").alias("rows")).write.format(
                "noop"
            ).mode("append").save()
            return QueryResult("ok", observation.get["rows"] if is_query else None)
        except RefusedStatementError as error:
            return QueryResult("refused", reason=str(error))
        except (
            Exception
        ) as error:  # One failing statement must not prevent the others from returning results.
            return QueryResult(
                "failed", reason=str(error).strip().partition("\nJVM stacktrace")[0]
            )

    def _result(self, statement: str) -> DataFrame:
        result = self.spark.sql(statement)
        # Functions referenced through IDENTIFIER() or inside a view only appear in the analysed plan.
        _reject_external_code(result._jdf.queryExecution().analyzed())
        return result.limit(self.max_rows)

    def _check(self, text: str | None) -> tuple[str, bool]:
        """Validate that the text is a single read-only statement and return ``(statement, is_query)``."""
        masked_sql, _, remainder = _mask_quotes_and_comments(text or "").partition(";")
        if not masked_sql.strip():
            raise RefusedStatementError("There is no statement")
        if remainder.strip():
            raise RefusedStatementError("Only one statement may be sent at a time")
        statement = text[: len(masked_sql)]
        first_keyword = re.match(r"[\s(]*(\w*)", masked_sql)[1].upper()
        if first_keyword in QUERY_KEYWORDS:
            self._check_query(statement)
        elif first_keyword not in CATALOG_KEYWORDS:
            raise RefusedStatementError(
                f"A statement must start with one of {', '.join(QUERY_KEYWORDS + CATALOG_KEYWORDS)}"
            )
        return statement, first_keyword in QUERY_KEYWORDS

    def _check_query(self, statement: str) -> None:
        """Use Spark's parser to reject external code and writes that start with a query keyword."""
        _reject_external_code(self._parser.parsePlan(statement))
        try:
            self._parser.parseQuery(statement)
        except ParseException:
            raise RefusedStatementError("The statement would change data") from None
