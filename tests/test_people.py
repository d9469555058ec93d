from citelake.operators.people import resolve_people
from tests.support import as_tuples, make_df

AUTHORSHIPS_SCHEMA = "work_id string, position int, name string, orcid string, affiliations array<string>"


def test_orcids_link_name_variants_and_affiliations_disambiguate_identical_names(spark):
    authorships = [
        ("w1", 10, "A. Lee", " O1", None),
        ("w1", 9, "Ann Lee", "o1", ["North"]),
        ("w2", 0, " ann lee", "o2", [None, "NORTH ", "East"]),
        ("w3", 0, "Ann Lee", "", ["South"]),
        ("w4", 0, None, None, ["South"]),
        ("w5", 0, " ", " ", ["South", ""]),
    ]
    people = resolve_people(make_df(spark, AUTHORSHIPS_SCHEMA, authorships))
    assert as_tuples(people, "work_id", "person_id", "paper_count", "orcid_count") == [
        *[("w1", "w1:9", 2, 2), ("w1", "w1:9", 2, 2), ("w2", "w1:9", 2, 2)],
        *[("w3", "w3:0", 1, 0), ("w4", "w4:0", 1, 0), ("w5", "w5:0", 1, 0)],
    ]
