"""Brokerage export files, kept whole (one row per file), parsed into rows.

Three feeds:

- ``positions_primary``: a title line, then per account a line ``NAME ...123``,
  a quoted header whose column order varies, quoted rows, and a blank line
  (sometimes missing) before the next section;
- ``income_primary``: a title line, a header, one line per expected payment;
- ``positions_secondary``: a flat CSV with trailing commas and footnotes.

``file_rows`` parses the files of all feeds in one pass: it splits a file into
numbered lines inside its own row and gives each data line its fields and the
header that names them, because the column order differs between files and
sections. The functions for the single feeds then look fields up by name, so
a job that needs several feeds saves those rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, QTY, parse_currency, parse_income_amount
from ledgerlake.functions.text import strip_ws

PRIMARY_POSITIONS = "positions_primary"
PRIMARY_INCOME = "income_primary"
SECONDARY_POSITIONS = "positions_secondary"

CASH = "CASH"

# Header names of the primary positions file.
PRIMARY_SYMBOL = "Symbol"
PRIMARY_DESCRIPTION = "Description"
PRIMARY_QUANTITY = "Qty (Quantity)"
PRIMARY_MARKET_VALUE = "Mkt Val (Market Value)"
PRIMARY_COST_BASIS = "Cost Basis"
# Rows of the primary file that are not positions, and its cash row.
PRIMARY_TOTAL_SYMBOL = "Positions Total"
PRIMARY_CASH_SYMBOL = "Cash & Cash Investments"

# Header names of the income file; cash interest rows use these symbols.
INCOME_SYMBOL = "Symbol"
INCOME_ACCOUNT = "Account Name"
INCOME_AMOUNT = "Transaction Amount"
INCOME_CASH_SYMBOLS = ("NO NUMBER", "NO NUMB")

# Keywords that find the secondary file's columns (first header containing it).
SECONDARY_KEYWORDS = {
    "account": "account name",
    "symbol": "symbol",
    "description": "description",
    "quantity": "quantity",
    "market_value": "value",
    "cost_basis": "cost basis",
}
# Secondary rows whose account contains one of these (any case) are totals,
# notes or footnotes; symbols containing these patterns are cash.
SECONDARY_SKIP_ACCOUNT = r"(?i)total|notes|\*"
SECONDARY_PENDING = r"(?i)pending"
SECONDARY_CASH_PATTERN = r"(?i)cash|core|vteb|xx"

# One CSV field after its comma (the line gets one in front): either a
# double-quoted text (with "" for a quote) or anything up to the next comma.
# The possessive repetitions never go back, so long fields need no deep stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

MONEY_FIELDS = ("quantity", "market_value", "cost_basis")


# --------------------------------------------------------------------------
# File selection
# --------------------------------------------------------------------------

def latest_broker_files(broker_files: DataFrame) -> DataFrame:
    """The newest file per owner and feed: latest ``modified_at``, then the
    smallest file name, then the smallest file id. Ranks file metadata only;
    the file text is not shuffled.

    Columns: owner_id, feed, file_id, file_name, modified_at.
    """
    meta = broker_files.select("owner_id", "feed", "file_id", "file_name", "modified_at")
    w = Window.partitionBy("owner_id", "feed").orderBy(
        F.col("modified_at").desc(), F.col("file_name").asc(), F.col("file_id").asc())
    return (meta.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r"))


def files_by_day(broker_files: DataFrame) -> DataFrame:
    """The file of each owner and feed that counts at the end of each day with a new one.

    Columns: owner_id, feed, day, next_day (null for the newest file), file_id.
    """
    day = F.to_date("modified_at").alias("day")
    meta = broker_files.select("owner_id", "feed", "file_id", "file_name", "modified_at", day)
    newest_first = Window.partitionBy("owner_id", "feed", "day").orderBy(
        F.col("modified_at").desc(), F.col("file_name").asc(), F.col("file_id").asc())
    best = meta.withColumn("_r", F.row_number().over(newest_first)).filter(F.col("_r") == 1)
    next_day = F.lead("day").over(Window.partitionBy("owner_id", "feed").orderBy("day"))
    return best.select("owner_id", "feed", "day", next_day.alias("next_day"), "file_id")


def newest_rows(broker_files: DataFrame, *feeds: str) -> DataFrame:
    """``file_rows`` of each owner's newest file of the given feeds (default: all)."""
    files = broker_files.filter(F.col("feed").isin(*feeds)) if feeds else broker_files
    newest = latest_broker_files(files).select("file_id")
    return file_rows(files.join(newest, on="file_id", how="left_semi"))


# --------------------------------------------------------------------------
# Line and field helpers
# --------------------------------------------------------------------------

def csv_fields(line: Column) -> Column:
    """The CSV fields of one line as an array: surrounding quotes removed and
    doubled quotes unescaped; an empty field (quoted or not) is null."""
    def unquote(f: Column) -> Column:
        value = F.when(f.rlike(r'(?s)^".*"$'),
                       F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"')).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)
    return F.transform(_raw_fields(line), unquote)


def _raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def field_count(line: Column) -> Column:
    """Number of CSV fields on a line (commas outside quoted text, plus one)."""
    return F.size(_raw_fields(line))


def field_by_name(fields: Column, names: Column, name: str) -> Column:
    """The field under header ``name`` (exact), or null when there is none."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def field_by_keyword(fields: Column, names: Column, keyword: str) -> Column:
    """The field under the first header whose lower-cased name contains ``keyword``."""
    pos = _keyword_position(names, keyword)
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def _keyword_position(names: Column, keyword: str) -> Column:
    hits = F.transform(names, lambda n: F.coalesce(F.lower(n).contains(keyword), F.lit(False)))
    return F.array_position(hits, F.lit(True))


# --------------------------------------------------------------------------
# One parse for all feeds
# --------------------------------------------------------------------------

def _is_account_line(line: Column) -> Column:
    return (line != "") & ~line.startswith('"') & line.contains("...")


def _is_header_line(line: Column) -> Column:
    return line.contains('"Symbol"')


def file_rows(files: DataFrame) -> DataFrame:
    """Data lines of brokerage files of all feeds, with their fields and the names of these.

    - Primary positions: lines starting with a quote below an account line and
      a header line; the latest of each above the line counts.
    - Secondary positions: line 1 is the header, its names without blanks and
      quotes; later lines with at least two fields are rows.
    - Expected income: line 1 is a title, line 2 the header; later lines that
      are not blank are rows.

    Files are first spread over the tasks by size, as a few large row groups
    may hold them all; each file stays whole.
    Columns: owner_id, feed, file_id, line_no, account_name (of the section;
    null in other feeds), names and fields (arrays in the same order).
    """
    feed = F.col("feed")
    sectioned, flat = feed == PRIMARY_POSITIONS, feed == SECONDARY_POSITIONS
    header_at = F.when(flat, 1).otherwise(2)

    def plain_name(name: Column) -> Column:
        return F.when(flat, F.regexp_replace(strip_ws(name), "[\"']", "")).otherwise(strip_ws(name))

    lines = F.split("content", r"\r?\n")
    split = files.hint("rebalance", "file_id").select(
        "owner_id", "feed", "file_id",
        F.when(sectioned, F.transform(lines, lambda l: strip_ws(l))).otherwise(lines).alias("lines"))
    numbered = F.transform("lines", lambda l, i: F.struct((i + 1).alias("pos"), l.alias("line")))
    section_headers = F.transform(F.filter(numbered, lambda s: _is_header_line(s["line"])),
                                  lambda s: F.struct(s["pos"].alias("pos"), csv_fields(s["line"]).alias("names")))
    only_header = F.array(F.struct(header_at.alias("pos"), F.transform(
        csv_fields(F.try_element_at("lines", header_at)), plain_name).alias("names")))
    # Only the (few) account and header lines travel with each exploded line.
    marked = split.select(
        "owner_id", "feed", "file_id", "lines",
        F.when(sectioned, F.filter(numbered, lambda s: _is_account_line(s["line"]))).alias("accounts"),
        F.when(sectioned, section_headers).otherwise(only_header).alias("headers"))
    exploded = marked.select("owner_id", "feed", "file_id", "accounts", "headers",
                             F.posexplode("lines").alias("pos", "line"))

    def latest_above(col: str) -> Column:
        return F.try_element_at(F.filter(col, lambda s: s["pos"] < F.col("line_no")), F.lit(-1))

    line = F.col("line")
    is_row = (F.when(sectioned, line.startswith('"') & ~_is_header_line(line) & F.col("account").isNotNull())
              .otherwise((strip_ws("line") != "") & (~flat | (field_count(line) >= 2))))
    return (exploded.withColumn("line_no", (F.col("pos") + 1).cast("int"))
            .withColumn("account", latest_above("accounts")).withColumn("header", latest_above("headers"))
            .filter(F.col("header").isNotNull() & is_row)
            .select("owner_id", "feed", "file_id", "line_no",
                    strip_ws(F.substring_index("account.line", "...", 1)).alias("account_name"),
                    F.col("header.names").alias("names"), csv_fields(line).alias("fields")))


# --------------------------------------------------------------------------
# Primary positions (sectioned)
# --------------------------------------------------------------------------

def sectioned_rows(rows: DataFrame) -> DataFrame:
    """Data rows of sectioned positions files, before any row filter.

    ``rows`` comes from ``file_rows``; rows of other feeds are left out.
    Columns: owner_id, file_id, line_no, account_name, symbol, description,
    and for each money field ``<field>_raw`` plus ``has_<field>``.
    """
    fields, names = F.col("fields"), F.col("names")
    money = {"quantity": PRIMARY_QUANTITY, "market_value": PRIMARY_MARKET_VALUE, "cost_basis": PRIMARY_COST_BASIS}
    return rows.filter(F.col("feed") == PRIMARY_POSITIONS).select(
        "owner_id", "file_id", "line_no", "account_name",
        field_by_name(fields, names, PRIMARY_SYMBOL).alias("symbol"),
        field_by_name(fields, names, PRIMARY_DESCRIPTION).alias("description"),
        *_money_columns({f: field_by_name(fields, names, name) for f, name in money.items()},
                        {f: F.array_contains(names, name) for f, name in money.items()}))


def _money_columns(values: dict[str, Column], present: dict[str, Column]) -> list[Column]:
    cols = []
    for field in MONEY_FIELDS:
        cols.append(values[field].alias(f"{field}_raw"))
        cols.append(F.coalesce(present[field], F.lit(False)).alias(f"has_{field}"))
    return cols


def read_sectioned_positions(broker_files: DataFrame) -> DataFrame:
    """Typed positions of each owner's newest primary positions file."""
    return sectioned_positions(newest_rows(broker_files, PRIMARY_POSITIONS))


def sectioned_positions(file_rows: DataFrame) -> DataFrame:
    """Typed positions of all the primary positions files among ``file_rows``.

    ``Positions Total`` rows are dropped; the cash row's symbol becomes CASH;
    a missing quantity or market value is 0; the cost basis stays null when
    unreadable; a missing description is ''.
    Columns: owner_id, file_id, line_no, account_name, symbol, description,
    quantity, market_value, cost_basis.
    """
    rows = sectioned_rows(file_rows)
    rows = rows.filter(F.col("symbol").isNull() | (F.col("symbol") != PRIMARY_TOTAL_SYMBOL))
    symbol = F.when(F.col("symbol") == PRIMARY_CASH_SYMBOL, F.lit(CASH)).otherwise(F.col("symbol"))
    return rows.select(
        "owner_id", "file_id", "line_no", "account_name", symbol.alias("symbol"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.coalesce(parse_currency("quantity_raw", QTY), F.lit(0)).cast(QTY).alias("quantity"),
        F.coalesce(parse_currency("market_value_raw", MONEY), F.lit(0)).cast(MONEY).alias("market_value"),
        parse_currency("cost_basis_raw", MONEY).alias("cost_basis"))


# --------------------------------------------------------------------------
# Secondary positions (flat)
# --------------------------------------------------------------------------

def flat_rows(rows: DataFrame) -> DataFrame:
    """Data rows of flat positions files, before any row filter.

    ``rows`` comes from ``file_rows``; rows of other feeds are left out. Each
    field is the first column whose lower-cased name contains its keyword.
    Columns: owner_id, file_id, line_no, account_raw, symbol_raw,
    description_raw, has_description, and ``<field>_raw`` / ``has_<field>``.
    """
    fields, names = F.col("fields"), F.col("names")
    kw = SECONDARY_KEYWORDS
    return rows.filter(F.col("feed") == SECONDARY_POSITIONS).select(
        "owner_id", "file_id", "line_no",
        field_by_keyword(fields, names, kw["account"]).alias("account_raw"),
        field_by_keyword(fields, names, kw["symbol"]).alias("symbol_raw"),
        field_by_keyword(fields, names, kw["description"]).alias("description_raw"),
        (_keyword_position(names, kw["description"]) > 0).alias("has_description"),
        *_money_columns({f: field_by_keyword(fields, names, kw[f]) for f in MONEY_FIELDS},
                        {f: _keyword_position(names, kw[f]) > 0 for f in MONEY_FIELDS}))


def _households_allow(households: DataFrame) -> DataFrame:
    return households.select("owner_id", "secondary_allow")


def account_allowed(account: Column, allow: Column) -> Column:
    """True when the allow-list is null, or the lower-cased account contains
    any lower-cased entry; an empty list allows nothing."""
    hit = F.exists(allow, lambda e: F.coalesce(F.lower(account).contains(F.lower(e)), F.lit(False)))
    return F.when(allow.isNull(), F.lit(True)).otherwise(hit)


def _kept_account_rows(rows: DataFrame) -> DataFrame:
    account = strip_ws("account_raw")
    return (rows.withColumn("account_name", account)
            .filter(F.col("account_name").isNotNull() & (F.col("account_name") != "")
                    & ~F.col("account_name").rlike(SECONDARY_SKIP_ACCOUNT)))


def allowed_secondary_accounts(broker_files: DataFrame, households: DataFrame) -> DataFrame:
    """Accounts of each owner's newest secondary file and whether the owner's
    allow-list keeps them. Columns: owner_id, account_name, allowed."""
    rows = _kept_account_rows(flat_rows(newest_rows(broker_files, SECONDARY_POSITIONS)))
    names = rows.select("owner_id", "account_name").distinct()
    return (names.join(_households_allow(households), on="owner_id", how="left")
            .select("owner_id", "account_name",
                    account_allowed(F.col("account_name"), F.col("secondary_allow")).alias("allowed")))


def read_flat_positions(broker_files: DataFrame, households: DataFrame) -> DataFrame:
    """Typed positions of each owner's newest secondary file, allowed accounts only."""
    return flat_positions(newest_rows(broker_files, SECONDARY_POSITIONS), households)


def flat_positions(file_rows: DataFrame, households: DataFrame) -> DataFrame:
    """Typed positions of all the secondary files among ``file_rows``, allowed accounts only.

    Symbols: empty or ``**`` is CASH; one containing ``pending`` drops the row;
    one containing cash, core, vteb or xx (any case) is CASH. Quantity and
    value default to 0, cost basis stays null; a column absent from the file
    reads as 0 (the description as the symbol).
    Columns: owner_id, file_id, line_no, account_name, symbol, description,
    quantity, market_value, cost_basis.
    """
    rows = _kept_account_rows(flat_rows(file_rows))
    rows = (rows.join(_households_allow(households), on="owner_id", how="left")
            .filter(account_allowed(F.col("account_name"), F.col("secondary_allow"))))
    s = strip_ws("symbol_raw")
    base = F.when(s.isNull() | (s == "") | (s == "**"), F.lit(CASH)).otherwise(s)
    rows = rows.withColumn("_sym", base).filter(~F.col("_sym").rlike(SECONDARY_PENDING))
    symbol = F.when(F.col("_sym").rlike(SECONDARY_CASH_PATTERN), F.lit(CASH)).otherwise(F.col("_sym"))
    description = F.when(F.col("has_description"),
                         F.coalesce(strip_ws("description_raw"), F.lit(""))).otherwise(symbol)

    def money(field: str, dtype: str, default_zero: bool) -> Column:
        parsed = parse_currency(f"{field}_raw", dtype)
        value = F.coalesce(parsed, F.lit(0)) if default_zero else parsed
        return F.when(F.col(f"has_{field}"), value).otherwise(F.lit(0)).cast(dtype)

    return rows.select(
        "owner_id", "file_id", "line_no", "account_name", symbol.alias("symbol"),
        description.alias("description"),
        money("quantity", QTY, True).alias("quantity"),
        money("market_value", MONEY, True).alias("market_value"),
        money("cost_basis", MONEY, False).alias("cost_basis"))


# --------------------------------------------------------------------------
# Expected income
# --------------------------------------------------------------------------

def income_rows(rows: DataFrame) -> DataFrame:
    """Rows of expected-income files among ``rows`` (from ``file_rows``).

    Columns: owner_id, file_id, line_no, symbol_raw, account_raw, amount_raw.
    """
    fields, names = F.col("fields"), F.col("names")
    return rows.filter(F.col("feed") == PRIMARY_INCOME).select(
        "owner_id", "file_id", "line_no",
        field_by_name(fields, names, INCOME_SYMBOL).alias("symbol_raw"),
        field_by_name(fields, names, INCOME_ACCOUNT).alias("account_raw"),
        field_by_name(fields, names, INCOME_AMOUNT).alias("amount_raw"))


def read_income(broker_files: DataFrame) -> DataFrame:
    """Payment rows of each owner's newest expected-income file."""
    return income_payments(newest_rows(broker_files, PRIMARY_INCOME))


def income_payments(file_rows: DataFrame) -> DataFrame:
    """Payment rows of all the expected-income files among ``file_rows``.

    Cash interest symbols become CASH; the account loses outer blanks; the
    amount is read with ``parse_income_amount`` (unreadable is 0).
    Columns: owner_id, file_id, line_no, symbol, account_name, amount.
    """
    rows = income_rows(file_rows)
    symbol = (F.when(F.col("symbol_raw").isin(*INCOME_CASH_SYMBOLS), F.lit(CASH))
              .otherwise(F.col("symbol_raw")))
    return rows.select("owner_id", "file_id", "line_no", symbol.alias("symbol"),
                       strip_ws("account_raw").alias("account_name"),
                       parse_income_amount("amount_raw", MONEY).alias("amount"))


# --------------------------------------------------------------------------
# Field audits over every snapshot
# --------------------------------------------------------------------------

def parse_money_fields(broker_files: DataFrame) -> DataFrame:
    """Every money and quantity field of every positions file (all snapshots),
    raw text beside its parsed value. Columns: file_id, line_no, field, raw, value."""
    rows = file_rows(broker_files)
    primary, secondary = sectioned_rows(rows), flat_rows(rows)
    cols = ["file_id", "line_no"] + [c for f in MONEY_FIELDS for c in (f"{f}_raw", f"has_{f}")]
    both = primary.select(*cols).unionByName(secondary.select(*cols))
    long = both.select("file_id", "line_no", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_raw").alias("raw"),
                 F.col(f"has_{f}").alias("present")) for f in MONEY_FIELDS])).alias("x"))
    return (long.filter(F.col("x.present"))
            .select("file_id", "line_no", F.col("x.field").alias("field"),
                    F.col("x.raw").alias("raw"),
                    parse_currency(F.col("x.raw"), QTY).alias("value")))


def parse_income_amounts(broker_files: DataFrame) -> DataFrame:
    """Every amount of every income file (all snapshots), unreadable as 0.
    Columns: file_id, line_no, raw, value."""
    rows = income_rows(file_rows(broker_files))
    return rows.select("file_id", "line_no", F.col("amount_raw").alias("raw"),
                       parse_income_amount("amount_raw", MONEY).alias("value"))
