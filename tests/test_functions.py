"""Tests for the cleansing rules. All names, emails and phone numbers are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableferry import functions as rules
from tests.awkward import NAMES, PHONES
from tests.support import frame, collect_rows

EXAMPLES = {
    rules.blank_to_null: {" a ": "a", "  ": None, "\t": "\t", None: None},
    rules.proper_case: {
        " aDA ": "Ada",
        "MARY JO": "Mary jo",
        "ANNE-LISE": "Anne-lise",
        "ßETA": "SSeta",
        "🌿IVY": "🌿ivy",
        "  ": "",
        None: None,
    },
    rules.clean_name: {"x": "X", "  ": "Unknown", None: "Unknown"},
    rules.clean_city: {"New Haven": "New haven", " ": None, None: None},
    rules.clean_state: {" ca ": "CA", "texas": "TE", "n": "N ", "ßa": "SS", "": None},
    rules.clean_email: {
        " A@BC.DE ": "a@bc.de",
        "a@b.com": None,
        "a@bc.d ": None,
        "a b@@cd.ef": "a b@@cd.ef",
        "": None,
    },
    rules.format_phone: {
        "212.555.0101": "(212) 555-0101",
        "(012)5550101": "(012) 555-0101",
        "+1 212 555 0101": None,
        "212/555/0101": None,
        "212-555-CALL": None,
        "2125550101\n": None,
        "": None,
    },
    rules.parse_date: {
        " 2021-3-4 ": "2021-03-04",
        "3/4/2021": "2021-03-04",
        "2021/03/04": "2021-03-04",
        "4-MAR-2021": "2021-03-04",
        "13/04/2021": None,
        "2021-02-30": None,
        "0000-01-01": None,
        "2021-03-04 junk": None,
        "03/04/21": None,
        "": None,
    },
    rules.parse_decimal: {
        " 4.5 ": "4.50",
        ".5": "0.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0" * 60 + "1." + "9" * 60: "2.00",
        "99999999.995": None,
        "$5": None,
        "1e3": None,
        "": None,
    },
    rules.parse_amount: {
        "$1,234.50": "1234.50",
        "1 2": "12.00",
        "1,5": "15.00",
        "(5)": None,
        "$": None,
    },
    rules.map_status: {
        " PENDING ": "Pending",
        "canceled": None,
        "Shipped\t": None,
        None: None,
    },
    rules.value_shape: {"04-Jul-2021": "99-A-9999", " é1": " é9", "": ""},
}


def apply_rule(spark, rule, texts):
    input_df = frame(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(input_df.select(rule(F.col("text"))))]


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    results = apply_rule(spark, lambda text: rule(text).cast("string"), EXAMPLES[rule])
    assert dict(zip(EXAMPLES[rule], results)) == EXAMPLES[rule]


def test_rules_accept_custom_options(spark):
    parsed_dates = apply_rule(
        spark, lambda text: rules.parse_date(text, ["yyyyMMdd"]), ["20210304", "x"]
    )
    assert parsed_dates == [date(2021, 3, 4), None]
    assert apply_rule(
        spark, lambda text: rules.map_status(text, {"cxl": "Off"}), [" CXL"]
    ) == ["Off"]
    assert apply_rule(spark, lambda text: rules.clean_name(text, "?"), [""]) == ["?"]


def test_full_name_propagates_nulls(spark):
    full_names = apply_rule(
        spark, lambda text: rules.full_name(F.lit("Ada"), text), ["Li", None]
    )
    assert full_names == ["Ada Li", None]


@pytest.mark.parametrize("namespace", [None, "default"])
def test_sql_functions_match_column_functions(spark, namespace):
    rules.register_sql_functions(spark, namespace)
    rules.register_sql_functions(spark, namespace)
    for rule in (rules.proper_case, rules.format_phone):
        sql_expr = F.expr(
            f"{namespace + '.' if namespace else ''}{rule.__name__}(text)"
        )
        input_df = frame(spark, [(text,) for text in NAMES + PHONES], "text string")
        assert collect_rows(input_df.select(sql_expr)) == collect_rows(
            input_df.select(rule(F.col("text")))
        )


def plain_amount(text):
    cleaned = re.sub("[$, ]", "", text)
    if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", cleaned) or not re.search(
        "[0-9]", cleaned
    ):
        return None
    amount = Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


def plain_date(text):
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%Y/%m/%d", "%d-%b-%Y"):
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def plain_proper_case(text):
    trimmed = text.strip(" ")
    return trimmed[:1].upper() + trimmed[1:].lower()


DATE_PART = st.sampled_from(
    "0 1 02 12 13 29 31 001 0000 1900 2000 2023 feb DEC Ebm".split()
)
DATE_TEXT = st.builds(
    str.join, st.sampled_from("-/."), st.tuples(DATE_PART, DATE_PART, DATE_PART)
)


@pytest.mark.parametrize(
    ("rule", "model", "texts"),
    [
        (rules.parse_amount, plain_amount, st.text("0599.,$ -+e", max_size=12)),
        (rules.parse_date, plain_date, DATE_TEXT),
        (rules.proper_case, plain_proper_case, st.text("aZ éİßΣǆ🌿\t", max_size=6)),
    ],
    ids=["amount", "date", "proper_case"],
)
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_rule_matches_python_reference(spark, rule, model, texts, data):
    values = data.draw(st.lists(texts, min_size=200, max_size=200))
    assert apply_rule(spark, rule, values) == [model(value) for value in values]
