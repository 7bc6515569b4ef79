from ledgerlake.operators.graph import link_components
from ledgerlake.schemas import CLIENTS


def test_components_follow_shared_identifiers(spark):
    rows = [("U3", "p1", None), ("U1", "p1", "t1"), ("U2", None, "t1"), ("U4", "p4", "t4"),
            ("U5", "p5", None), ("U5", "p5", "t5"), ("U6", "p6", "t5"), ("U7", None, None)]
    tl = spark.createDataFrame(
        [(c, None, None, None, None, p, None, t) for c, p, t in rows],
        "client_id string, last_name string, first_name string, patronymic string, "
        "date_of_birth timestamp_ntz, passport_num string, passport_valid_to timestamp_ntz, "
        "phone string")
    got = sorted(tuple(r) for r in link_components(tl).collect())
    assert got == [("U1", "U1", 3), ("U2", "U1", 3), ("U3", "U1", 3),
                   ("U5", "U5", 2), ("U6", "U5", 2)]
    assert CLIENTS.key == "client_id"
