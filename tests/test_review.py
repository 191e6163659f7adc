"""Claim reviews on a few made-up rows with answers written by hand."""

import datetime as dt

from claimsmith.operators import review

CLAIMS = "claim_id string, patient_id long, provider_id long, diagnosis string, claim_amount double, status string, date_submitted date"
NAN = float("nan")


def day(month, number):
    return dt.date(2025, month, number)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_latest_message_counts(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    message = lambda claim, amount, diagnosis="Flu": f'{{"claim_id": "{claim}", "amount": {amount}, "diagnosis": "{diagnosis}"}}'.encode()
    messages = spark.createDataFrame(
        [("A", message("1", 5), early), ("A", message("1", 5), early), ("A", message("1", 7, " FLU"), late), ("A", message("2", 1), late),
         ("A", message("2", 2), late), (None, message("9", "null"), early), ("A", b"{", late), ("A", b'{"amount": 3}', late)],
        "key string, value binary, produced_at timestamp_ntz")
    claims = spark.createDataFrame([("1", 1, 1, "flu ", 7.0, "x", None), ("2", 1, 1, "Flu", 1.0, "x", None), ("3", 1, 1, None, NAN, "x", None)], CLAIMS)
    assert _rows(review.reconcile_messages(messages, claims)) == [
        ("1", "agrees", 2, 7.0, 7.0), ("2", "differs", 2, 2.0, 1.0), ("3", "not_sent", 0, None, None), ("9", "not_in_table", 1, None, None)]


def test_only_whole_messages_are_compared_by_time(spark):
    """Fields of a message aren't carried along while the latest one is sought."""
    at = dt.datetime(2025, 1, 1)
    messages = spark.createDataFrame(  # made-up messages of the same time: the greater bytes count
        [("A", b'{"claim_id": "1", "amount": 9, "diagnosis": "Flu"}', at), (None, b'{"claim_id": "1", "diagnosis": null}', at),
         ("B", b'{"claim_id": "1", "amount": 9, "diagnosis": "Flu"}', at), (None, b'{"claim_id": "1", "diagnosis": null}', at)],
        "key string, value binary, produced_at timestamp_ntz")
    found = review.reconcile_messages(messages, spark.createDataFrame([("1", 1, 1, None, NAN, "x", None)], CLAIMS))
    assert _rows(found) == [("1", "agrees", 3, None, None)]
    sums = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate(" in line]
    assert sums and not any("diagnosis" in line for line in sums)


def test_double_billing_pairs_direct_neighbours(spark):
    claims = spark.createDataFrame(
        [("a", 1, 1, "Flu", 1.0, "Approved", day(1, 1)), ("b", 1, 2, " FLU ", NAN, "Pending", day(1, 8)), ("c", 1, 1, "Flu", 3.0, "Denied", day(1, 9)),
         ("d", 1, 1, "Flu", 4.0, "Approved", day(1, 16)), ("e", 1, 1, "MRI", 5.0, "Approved", day(1, 16)), ("f", 2, 1, "MRI", 6.0, "Approved", day(1, 16)),
         ("g", 2, 1, "MRI", 7.0, "Approved", day(1, 16)), ("h", None, 1, "MRI", 7.0, "Approved", day(1, 16)), ("i", 2, 1, "MRI", 7.0, None, day(1, 17))],
        CLAIMS)
    assert _rows(review.possible_double_billing(claims)) == [
        ("b", 1, 2, None, day(1, 8), "a", 1, 1.0, 7), ("g", 2, 1, 7.0, day(1, 16), "f", 1, 6.0, 0)]
    assert review.possible_double_billing(claims.limit(0)).count() == 0


def test_busy_months(spark):
    dates = [day(1, 1)] * 6 + [day(2, 5)] * 1 + [day(3, 9)] * 3
    claims = spark.createDataFrame([("x", 1, 1, None, None, None, d) for d in dates] + [("y", 2, 1, None, None, None, day(1, 31))] * 9, CLAIMS)
    assert _rows(review.patient_claim_frequency(claims)) == [
        (1, day(1, 1), 6, 2.0, True), (1, day(2, 1), 1, 4.5, False), (1, day(3, 1), 3, 3.5, False), (2, day(1, 1), 9, None, False)]


def test_names_find_patients(spark):
    patients = spark.createDataFrame([(1, "Ann  Lee"), (2, "José Núñez"), (3, "bo chen"), (4, " Bo Chen"), (5, " "), (6, None)], "patient_id long, name string")
    lines = spark.createDataFrame(
        [("a.csv", 2, None, " ann\tLEE\n"), ("a.csv", 3, "N/A", "JOSÉ NÚÑEZ"), ("a.csv", 4, "", "Bo Chen"), ("a.csv", 5, None, " "),
         ("a.csv", 6, " 801.0", "Ann Lee"), ("a.csv~", 7, None, "Ann Lee"), ("a.csv", 8, "8O1", "Jose Nunez"), ("a.csv", 8, None, None)],
        "source_file string, line_no int, patient_id string, patient_name string")
    assert [(r[1], r[3], r[4]) for r in _rows(review.link_lines_to_patients(lines, patients))] == [
        (2, 1, 1), (3, 1, 2), (4, 2, None), (5, 0, None), (8, 0, None), (8, 0, None)]


def test_reporting_triangle(spark):
    rows = [(0.1, day(1, 31), dt.datetime(2025, 2, 1)), (0.2, day(1, 1), dt.datetime(2025, 2, 28)), (None, day(1, 5), dt.datetime(2024, 12, 31)),
            (1e21, day(1, 5), dt.datetime(2026, 1, 1)), (5.0, None, dt.datetime(2025, 2, 1))]
    claims = spark.createDataFrame(rows, "claim_amount double, date_submitted date, arrived_at timestamp_ntz")
    assert _rows(review.reporting_delay(claims)) == sorted([
        (day(1, 1), -1, 1, None, 1, None), (day(1, 1), 1, 2, 0.3, 3, 0.3), (day(1, 1), 12, 1, 1e21, 4, 1e21)], key=str)
