"""Counterparty resolution, the entity dimension and attribute widening."""

from __future__ import annotations

import json

from tables import write_inputs
from tideway.plans import queries as q


def company(dc, parent, attributes=None, name="Made-up Co"):
    return {"dcId": dc, "registration": {"legalName": name}, "relationships": {"parentGroup": {"value": parent}},
            "attributes": attributes, "export_id": 0}


def group(gid, attributes=None):
    return {"groupId": gid, "profile": {"displayName": f"Group {gid}"}, "attributes": attributes, "export_id": 1}


def cp(cp_id, group_id=None, dc_id=None):
    return {"cp_id": cp_id, "cp_name": f" name {cp_id} ", "group_id": group_id, "dc_id": dc_id}


def test_counterparty_resolution_and_provenance(spark):
    root = write_inputs(spark, {
        "companies": [company("10", "G1"), company("20", "G2")],
        "corporate_groups": [group("G1"), group("G2")],
        "counterparties": [cp("A", group_id="G9", dc_id="10"), cp("B", dc_id="20"), cp("C", dc_id="99"), cp("D")],
    })
    got = {r["cp_id"]: (r["group_id"], r["is_standalone"], r["node_shape"], r["cp_name"])
           for r in q.counterparty_resolve(spark, root).collect()}
    assert got["A"] == ("G9", False, None, " name A ")
    assert got["B"][:3] == ("G2", False, None)
    assert got["C"][:3] == (None, True, "diamond")
    assert got["D"][:3] == (None, True, "diamond")
    ent = {(r["entity_kind"], r["entity_id"]): r["source"] for r in q.entity_dimension(spark, root).collect()}
    assert ent[("counterparty", "A")] == ["counterparty", "groups.json"]
    assert ent[("counterparty", "C")] == ["companies.json", "counterparty"]
    assert ent[("counterparty", "D")] == ["counterparty"]
    assert ent[("group", "G1")] == ["groups.json"] and ent[("company", "10")] == ["companies.json"]


def test_attribute_widening_one_level(spark):
    attrs = [
        {"name": "x", "value": '"Low"'},
        {"name": "x", "value": '{"label": "Malta", "iso2": "MT"}'},
        {"name": "y", "value": '["a", 1]'},
        {"name": "z", "value": "{}"},
        {"name": "w", "value": '"first"'},
        {"name": "w", "value": '"second"'},
        {"name": "n", "value": "null"},
        {"name": "k", "value": "12"},
    ]
    root = write_inputs(spark, {
        "companies": [company("10", "G1", attrs), company("20", "G1", []), company("30", "G1", None)],
        "corporate_groups": [group("G1", [{"name": "o", "value": '{"a": {"b": 1}}', "valueType": "object"}])],
    })
    cells = {(r["entity_id"], r["attr_column"]): r["value"] for r in q.attribute_widen(spark, root).collect()}
    assert cells[("10", "attr_x")] == "Low"
    assert cells[("10", "attr_x_label")] == "Malta" and cells[("10", "attr_x_iso2")] == "MT"
    assert json.loads(cells[("10", "attr_y")]) == ["a", 1]
    assert not any(k[1].startswith("attr_z") for k in cells)
    assert cells[("10", "attr_w")] == "second"
    assert cells[("10", "attr_n")] is None and cells[("10", "attr_k")] == "12"
    assert json.loads(cells[("G1", "attr_o_a")]) == {"b": 1}
    assert not any(k[0] in ("20", "30") for k in cells)
    flat = {r["dc_id"]: r["attributes_json"] for r in q.company_flatten(spark, root).collect()}
    assert flat["30"] is None and json.loads(flat["10"])[0] == {"name": "x", "value": '"Low"'}
