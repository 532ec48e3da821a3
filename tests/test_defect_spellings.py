"""Spellings of defect types that stand for the same defect."""

from plantline.operators.quality import defect_type_spellings


def test_spellings_stand_for_the_most_common_one(spark):
    written = ["Rayé"] * 3 + ["raye", "RAYÉ", "\u200bRaye ", "Short Shot", "ShortShot", "", " \u200b", None]
    rows = defect_type_spellings(spark.createDataFrame([(text,) for text in written], "DefectType string")).collect()
    assert {r.defect_type: (r.inspections, r.usual_spelling) for r in rows} == {
        "Rayé": (3, "Rayé"),
        "raye": (1, "Rayé"),
        "RAYÉ": (1, "Rayé"),
        "\u200bRaye ": (1, "Rayé"),
        "Short Shot": (1, "Short Shot"),
        "ShortShot": (1, "ShortShot"),
        "": (1, ""),
        " \u200b": (1, ""),
    }


def test_no_inspections_give_no_spellings(spark):
    assert defect_type_spellings(spark.createDataFrame([], "DefectType string")).count() == 0
