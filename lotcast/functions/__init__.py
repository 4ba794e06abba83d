"""Column expressions for timestamps, calendars, air quality grades, and booking and parking rules.

Arguments are column names or SQL expressions. Functions without arguments read the library's standard columns, such as
``weekday_no`` or ``rainfall_mm``. Everything here compiles to built-in Spark expressions.
"""
