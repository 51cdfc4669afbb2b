"""Fixed-width fields read as numbers only when they are made of digits."""

from cohortlab.sources.fixed_width import parse_mortality_lines


def test_only_digits_are_numbers_and_lines_of_white_space_are_skipped(spark):
    line = "1" + " " * 13 + "11" + " " * 29
    rows = [("x_2017_2018_y.dat", line + months) for months in ("NaN", "Inf", "12D", " 12")]
    lines = spark.createDataFrame([*rows, ("x_2017_2018_y.dat", "\t\t"), ("x_2017_2018_y.dat", None)],
                                  "file_name STRING, record STRING")
    assert [r.FUTIME for r in parse_mortality_lines(lines).collect()] == [None, None, None, 12.0]
