from ringback.operators import setups
from ringback.sources import schemas

A, B, C = "79160000001", "79260000002", "79030000003"


def message(capture, frame, t, a, b, ref, end=None):
    """A made-up call setup, or with ``end`` (a release cause) the report that ends the call."""
    one = lambda x: None if x is None else x if isinstance(x, list) else [x]
    codes = ([2, 9], None, [44]) if end else ([2], [2], [0])
    return (capture, frame, float(t), one(a), None, one(b), *codes, None, [17], one(ref), None, one(end))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def table(spark, made):
    return spark.createDataFrame(made, schemas.SIGNAL_MESSAGES).repartition(3)


def test_repeated_setups(spark):
    made = [
        message("b", 1, 100, A, B, "r1"),
        message("a", 9, 100, A, B, "r1"),  # the same instant: the smaller capture file is first
        message("c", 1, 102.5, A, B, "r1"),
        message("c", 2, 103, B, A, "r2"),
        message("c", 3, 104, A, [B, C], "r1"),  # other numbers, another call
        message("c", 4, 105, None, B, "r3"),
        message("d", 1, 107, None, B, "r3"),  # NULL equals NULL; the line gives no call
        message("d", 2, 108, A, B, None),
        message("d", 3, 109, A, B, None),  # no reference, no call to repeat
        message("d", 4, 110, A, B, "r1", end="80:90"),
    ]
    assert rows(setups.repeated_call_setups(table(spark, made), 60)) == [
        ("b", 1, "a", 9, 0.0, False),
        ("c", 1, "a", 9, 2.5, True),
        ("d", 1, "c", 4, 2.0, False),
    ]
    assert setups.repeated_call_setups(table(spark, []).limit(0)).count() == 0


def test_callbacks_by_release_cause(spark):
    made = [
        message("a", 1, 0, A, B, "r1"), message("a", 2, 5, A, B, "r1", end="80:90"),
        message("a", 3, 6, A, B, "r1"),  # signalled again, not a call of its own
        message("a", 4, 30, B, A, "r2"), message("a", 5, 31, A, B, "r2", end="80:91"),
        message("a", 6, 89, B, A, "r3"), message("a", 7, 95, A, B, "r3", end="80:90"),
        message("a", 8, 149, A, B, "r4"),  # exactly 60 seconds later; no report of its end
        message("a", 9, 150, A, C, "r5"),  # C never calls A
        message("a", 10, 151, A, A, "r6"),
    ]
    for split in (60, 7):
        got = rows(setups.callbacks_by_release_cause(table(spark, made), 60, split))
        assert got == sorted([(16, 2, 1, 1), (17, 1, 1, 0), (None, 1, 0, 0)], key=str)
    many = [message("h", i, i * 10, *((A, B) if i % 3 else (B, A)), f"x{i}") for i in range(90)]
    ((cause, calls, followed, returned),) = rows(setups.callbacks_by_release_cause(table(spark, many), 60, 50))
    assert (cause, calls, followed, returned) == (None, 90, 89, 59)
