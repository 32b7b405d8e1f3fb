from sponsorlab.operators import metrics as M


def test_quartiles_are_closed_on_the_right_and_merge_equal_points(spark):
    rows = [(i, float(i), 7, [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 9.0][i - 1] if i < 9 else None) for i in range(1, 10)]
    df = spark.createDataFrame(rows + [(10, float("nan"), None, None)], "id long, even double, constant int, lumpy double")
    found = {}
    for r in M.value_quartiles(df, ["even", "constant", "lumpy"], "id").collect():
        found.setdefault(r.column, {}).setdefault(r.quartile, []).append(r.id)
    assert {c: {q: sorted(ids) for q, ids in quartiles.items()} for c, quartiles in found.items()} == {
        "even": {"q1": [1, 2, 3], "q2": [4, 5], "q3": [6, 7], "q4": [8, 9]}, "constant": {"q1": list(range(1, 10))},
        # The points are 1, 1, 1, 1.25 and 9.
        "lumpy": {"q1": [1, 2, 3, 4, 5, 6], "q2": [7, 8]}}
