"""Field and number parsing for CSV lines whose schema can vary by row."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*\z"


def split_csv_line(line: str) -> Column:
    """Split a CSV line into an array of fields. Lines without quotes, the common case, use a plain split."""
    unquote_sql = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    split_quoted_sql = f"transform(regexp_extract_all({line} || ',', r'{_CSV_FIELD_PATTERN}', 1), field -> {unquote_sql})"
    return expr(
        f"""if(contains({line}, '"'), {split_quoted_sql}, split({line}, ','))"""
    )


def field_at_sql(fields: str, position: str) -> str:
    """Build SQL for the field at a 1-based position. Evaluates to null if the position is 0 or out of bounds."""
    return f"get({fields}, int({position}) - 1)"


def parse_number(text: str, data_type: str = "DOUBLE") -> Column:
    """Parse a finite number as ``data_type``, returning null if invalid. A plain cast would accept "NaN" and "1d"."""
    cast_sql = f"try_cast({text} AS {data_type})"
    if data_type != "DOUBLE":
        return expr(cast_sql)
    return expr(
        f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    )
