"""A small sequential model of the jobs, in plain Python, for comparisons.

It walks message rows one by one with the standard ``json`` module and
applies the rules as written in the package documentation, so it shares no
code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
TYPES = ("NBIRTH", "DDATA", "NDATA", "NDEATH", "NCMD", "DCMD")
DATA_TYPE_COLUMN = {"Float": "DOUBLE", "Double": "DOUBLE", "UInt64": "LONG", "Int": "INT",
                    "Boolean": "BOOLEAN", "String": "STRING"}
MIN_S, MAX_S = -62135596800, 253402300799


def _reject_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse_object(payload):
    """The payload as a dict when it is exactly one strict JSON object."""
    if payload is None:
        return None
    try:
        obj = json.loads(payload, object_pairs_hook=_reject_duplicates,
                         parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def route(topic):
    t = topic[:-1] if topic.endswith("/") else topic
    levels = t.split("/")
    if len(levels) >= 4:
        group, node = levels[1], levels[3]
        device = levels[4] if len(levels) >= 5 else ""
    else:
        group = node = device = ""
    mtype = next((name for name in TYPES if f"/{name}/" in topic), "UNKNOWN")
    return group, mtype, node, device


def kind(present, v):
    if not present or v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int" if INT64_MIN <= v <= INT64_MAX else "float"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    return "other"


def value_text(k, v):
    if k == "bool":
        return "true" if v else "false"
    if k == "string":
        return v
    if k == "int":
        return str(v)
    if k == "float":
        return "%f" % float(v)
    return "unknown_type"


def json_int(obj, key):
    v = obj.get(key) if obj is not None else None
    if isinstance(v, int) and not isinstance(v, bool) and INT64_MIN <= v <= INT64_MAX:
        return v
    return None


def payload_time(obj):
    v = json_int(obj, "timestamp")
    if v is None or not (MIN_S <= v <= MAX_S):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)


def table_name(name):
    rest = name.split("/", 1)[1] if "/" in name else name
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest)
    return re.sub(r"[^a-z0-9_]", "_", lowered)


def column_type(data_type, k):
    if data_type in DATA_TYPE_COLUMN:
        return DATA_TYPE_COLUMN[data_type]
    if data_type is None or data_type == "":
        return {"bool": "BOOLEAN", "int": "LONG", "float": "DOUBLE"}.get(k, "STRING")
    return "STRING"


class Model:
    """All derived tables of a list of (msg_id, recv_ts, topic, payload) rows."""

    def __init__(self, rows, existing_catalog=()):
        seen = {}
        for r in rows:
            seen.setdefault(r[0], r)
        self.messages = sorted(seen.values(), key=lambda r: (r[1], r[0]))
        self.msgs = []
        self.metrics = []
        for msg_id, recv_ts, topic, payload in self.messages:
            group, mtype, node, device = route(topic)
            obj = parse_object(payload)
            m = dict(msg_id=msg_id, recv_ts=recv_ts, topic=topic, group_id=group, msg_type=mtype,
                     node_id=node, device_id=device, parse_ok=obj is not None,
                     payload_ts=payload_time(obj), seq=json_int(obj, "seq"), obj=obj)
            arr = obj.get("metrics") if obj is not None else None
            m["metrics_list"] = arr if isinstance(arr, list) else None
            self.msgs.append(m)
            if m["metrics_list"] is not None:
                for pos, e in enumerate(m["metrics_list"]):
                    d = e if isinstance(e, dict) else {}
                    name = d.get("name") if isinstance(d.get("name"), str) else ""
                    dtype = d.get("dataType") if isinstance(d.get("dataType"), str) else None
                    k = kind("value" in d, d.get("value"))
                    v = d.get("value")
                    ts_ok = (isinstance(d.get("timestamp"), int) and not isinstance(d.get("timestamp"), bool)
                             and INT64_MIN <= d.get("timestamp") <= INT64_MAX)
                    self.metrics.append(dict(
                        m, pos=pos, metric_name=name, data_type=dtype, value_kind=k,
                        value_text=value_text(k, v),
                        value_double=float(v) if k in ("int", "float") else None,
                        value_long=v if k == "int" else None,
                        value_bool=v if k == "bool" else None,
                        valid=(isinstance(e, dict) and isinstance(d.get("name"), str) and ts_ok
                               and isinstance(d.get("dataType"), str)
                               and k in ("bool", "int", "float", "string")),
                        table_name=table_name(name), column_type=column_type(dtype, k)))
        self._validate()
        self._catalog(existing_catalog)
        self._readings()

    def _validate(self):
        by_msg = defaultdict(list)
        for x in self.metrics:
            by_msg[x["msg_id"]].append(x)
        self.accepted = {}
        for m in self.msgs:
            if m["msg_type"] not in ("NBIRTH", "DDATA"):
                continue
            ok = (m["parse_ok"] and m["payload_ts"] is not None and m["seq"] is not None
                  and m["metrics_list"] is not None
                  and all(x["valid"] for x in by_msg[m["msg_id"]])
                  and not (m["msg_type"] == "DDATA" and m["device_id"] == ""))
            self.accepted[m["msg_id"]] = ok
        self.by_msg = by_msg

    def declarations(self):
        out = []
        for x in self.metrics:
            if not self.accepted.get(x["msg_id"]) or x["table_name"] == "":
                continue
            if x["msg_type"] == "NBIRTH" and x["metric_name"].startswith("Inputs/"):
                out.append(dict(x, source="birth"))
            elif x["msg_type"] == "DDATA":
                out.append(dict(x, source="data"))
        return out

    def _catalog(self, existing):
        cat = {}
        for d in sorted(self.declarations(), key=lambda d: (d["recv_ts"], d["msg_id"], d["pos"])):
            cat.setdefault(d["table_name"], d["column_type"])
        for name, ctype in existing:
            if name:
                cat[name] = ctype
        self.catalog = cat

    def _readings(self):
        self.readings = {}
        self.metric_rejects = set()
        for x in self.metrics:
            if x["msg_type"] != "DDATA" or not self.accepted.get(x["msg_id"]):
                continue
            key = (x["msg_id"], x["pos"])
            t = self.catalog.get(x["table_name"])
            k = x["value_kind"]
            if x["table_name"] == "" or t is None or ((x["column_type"] == "STRING") != (t == "STRING")):
                self.metric_rejects.add(key)
                continue
            fits = {"DOUBLE": k in ("int", "float"), "LONG": k == "int",
                    "INT": k == "int" and -(2 ** 31) <= (x["value_long"] or 0) <= 2 ** 31 - 1,
                    "BOOLEAN": k == "bool", "STRING": True}[t]
            if not fits:
                self.metric_rejects.add(key)
                continue
            self.readings[key] = dict(
                table_name=x["table_name"], timestamp=x["payload_ts"], node_id=x["node_id"],
                device_id=x["device_id"], metric_name=x["metric_name"],
                value_double=x["value_double"] if t == "DOUBLE" else None,
                value_long=x["value_long"] if t in ("LONG", "INT") else None,
                value_bool=x["value_bool"] if t == "BOOLEAN" else None,
                status=x["value_text"] if t == "STRING" else None)

    # ---------------------------------------------------------------- rules
    def rule_keys(self):
        out = defaultdict(set)
        for x in self.metrics:
            n, t, k = x["metric_name"], x["msg_type"], x["value_kind"]
            key = (x["msg_id"], x["pos"])
            num = k in ("int", "float")
            v = x["value_double"]
            if t == "NBIRTH" and any(p in n for p in ("Emergency_stop", "Reboot", "Rebirth")):
                out["birth_control_metrics"].add(key)
            if t == "NBIRTH" and "Hardware" in n:
                out["hardware_inventory"].add(key)
            if t == "NDATA" and "Temperature" in n and num and (v < -10 or v > 60):
                out["node_temperature_alerts"].add(key)
            if t == "NDATA" and "CO2" in n and num and v > 5000:
                out["co2_alerts"].add(key)
            if t == "NDATA" and "Alarms" in n and num:
                code = x["value_long"] if k == "int" else (math.trunc(v) if math.isfinite(v) else 0)
                if code != 0:
                    out["alarm_code_alerts"].add(key)
            if t == "DDATA" and n == "temperature" and num and (v < -10 or v > 60):
                out["device_temperature_alerts"].add(key)
            if t == "NCMD" and any(p in n for p in ("Emergency_stop", "Reboot", "shutdown")):
                out["critical_commands"].add(key)
        for m in self.msgs:
            if m["msg_type"] in ("NCMD", "DCMD"):
                out["command_audit"].add(m["msg_id"])
            if m["msg_type"] in ("NBIRTH", "NDATA", "DDATA", "NCMD") and not m["parse_ok"]:
                out["parse_failures"].add(m["msg_id"])
        return out

    # ------------------------------------------------------------- lifecycle
    def lifecycle(self):
        """Sequential registry walk: sessions, unregistered data and deaths."""
        open_birth = {}
        sessions = {}
        unregistered = set()
        deaths = {}
        for m in self.msgs:
            node, t = m["node_id"], m["msg_type"]
            if t == "NDATA" and node not in open_birth:
                unregistered.add(m["msg_id"])
            if node == "" or t not in ("NBIRTH", "NDEATH"):
                continue
            if node in open_birth:
                b = open_birth.pop(node)
                reason = "rebirth" if t == "NBIRTH" else "death"
                sessions[b["msg_id"]] = (node, b["recv_ts"], m["recv_ts"], m["msg_id"], reason)
                if t == "NDEATH":
                    secs = (m["recv_ts"] - b["recv_ts"]).total_seconds()
                    minutes = int(secs // 60) if secs >= 0 else -int((-secs) // 60)
                    deaths[m["msg_id"]] = (node, b["msg_id"], minutes)
            if t == "NBIRTH":
                open_birth[node] = m
        for node, b in open_birth.items():
            sessions[b["msg_id"]] = (node, b["recv_ts"], None, None, None)
        return sessions, unregistered, deaths

    def registered_at(self, c):
        """Nodes with an open session at check time ``c`` and their birth times."""
        sessions, _, _ = self.lifecycle()
        out = {}
        for node, birth, end, _, _ in sessions.values():
            if birth < c and (end is None or end >= c):
                out[node] = birth
        return out

    def rate_windows(self, types, limit):
        counts = defaultdict(int)
        for m in self.msgs:
            if m["msg_type"] in types:
                counts[m["recv_ts"].replace(second=0, microsecond=0)] += 1
        return {w: n for w, n in counts.items() if n > limit}
