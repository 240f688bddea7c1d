"""A plain-Python, one-delivery-at-a-time loader used as the brute-force check.

It applies the load rules literally: each delivery, in order, is checked
against the star as left by the deliveries accepted before it.
"""

from __future__ import annotations

from collections import Counter, defaultdict

HARD = ["year", "gender", "education_level_code", "births", "mother_average_age",
        "average_birth_weight", "state_abbreviation"]
KEY = ["state_abbreviation", "year", "education_level_code", "gender"]
LIMITS = {"state": 50, "state_abbreviation": 2, "mother_education_level": 255}


def _leap(y):
    return (y % 4 == 0 and y % 100 != 0) or y % 400 == 0


class Star:
    def __init__(self, states, years, levels, facts):
        self.state = {a: s for s, a in states}          # code -> name
        self.state_holders = defaultdict(set)
        for s, a in states:
            self.state_holders[s].add(a)
        self.years = {y: leap for y, leap in years}
        self.edu = {c: lab for c, lab in levels}
        self.edu_holders = defaultdict(set)
        for c, lab in levels:
            self.edu_holders[lab].add(c)
        self.keys = {tuple(f[:4]) for f in facts}
        self.facts = [tuple(f) for f in facts]


def rules_for(rows: list[dict], star: Star, names=None, labels=None, codes_by_name=None,
              codes_by_label=None, keys=None) -> set[str]:
    """The load rules a delivery breaks against ``star``.

    The per-delivery lookups are built from ``rows`` unless given (to judge
    some rows within a larger delivery).
    """
    rules = set()
    if names is None:
        names, labels = defaultdict(set), defaultdict(set)
        codes_by_name, codes_by_label = defaultdict(set), defaultdict(set)
        for r in rows:
            a, s = r["state_abbreviation"], r["state"]
            c, lab = r["education_level_code"], r["mother_education_level"]
            if a is not None and s is not None:
                names[a].add(s)
                codes_by_name[s].add(a)
            if c is not None and lab is not None:
                labels[c].add(lab)
                codes_by_label[lab].add(c)
        keys = Counter(tuple(r[k] for k in KEY) for r in rows if all(r[k] is not None for k in KEY))
    for r in rows:
        a, s = r["state_abbreviation"], r["state"]
        c, lab = r["education_level_code"], r["mother_education_level"]
        hard = any(r[k] is None for k in HARD)
        nn_s = s is None and (a is None or (a not in star.state and not names[a]))
        nn_e = lab is None and (c is None or (c not in star.edu and not labels[c]))
        if hard or nn_s or nn_e:
            rules.add("not_null")
        g = r["gender"]
        if g is not None and g not in ("M", "F"):
            rules.add("domain")
        for col, limit in LIMITS.items():
            v = r[col]
            if v is not None and len(v.rstrip(" ")) > limit:
                rules.add("length")
        k = tuple(r[x] for x in KEY)
        if all(x is not None for x in k) and (keys[k] > 1 or k in star.keys):
            rules.add("primary_key")
        if a is not None and s is not None:
            if (a in star.state and star.state[a] != s) or (a not in star.state and len(names[a]) > 1):
                rules.add("state_name")
            if any(h != a for h in star.state_holders.get(s, ())) or len(codes_by_name[s]) > 1:
                rules.add("unique")
        if c is not None and lab is not None:
            if (c in star.edu and star.edu[c] != lab) or (c not in star.edu and len(labels[c]) > 1):
                rules.add("education_label")
            if any(h != c for h in star.edu_holders.get(lab, ())) or len(codes_by_label[lab]) > 1:
                rules.add("unique")
    return rules


def apply(rows: list[dict], star: Star) -> tuple[int, int, int]:
    """Add an accepted delivery to the star; returns (new states, new years, new levels)."""
    ns = ny = ne = 0
    names = defaultdict(set)
    labels = defaultdict(set)
    for r in rows:
        if r["state"] is not None:
            names[r["state_abbreviation"]].add(r["state"])
        if r["mother_education_level"] is not None:
            labels[r["education_level_code"]].add(r["mother_education_level"])
    for r in rows:
        a, c, y = r["state_abbreviation"], r["education_level_code"], r["year"]
        if a not in star.state:
            star.state[a] = max(names[a])
            star.state_holders[star.state[a]].add(a)
            ns += 1
        if c not in star.edu:
            star.edu[c] = max(labels[c])
            star.edu_holders[star.edu[c]].add(c)
            ne += 1
        if y not in star.years:
            star.years[y] = _leap(y)
            ny += 1
        star.keys.add(tuple(r[k] for k in KEY))
        star.facts.append((a, y, c, r["gender"], r["births"], r["mother_average_age"],
                           r["average_birth_weight"]))
    return ns, ny, ne


def load_in_order(deliveries: list[tuple], star: Star) -> dict:
    """``deliveries``: (order_key, batch, rows) tuples.  Returns batch -> outcome."""
    out = {}
    for _, batch, rows in sorted(deliveries, key=lambda d: d[0]):
        broken = rules_for(rows, star)
        if broken:
            out[batch] = (False, len(rows), 0, 0, 0, 0, sorted(broken))
        else:
            ns, ny, ne = apply(rows, star)
            out[batch] = (True, len(rows), len(rows), ns, ny, ne, [])
    return out


# --------------------------------------------------------------------------- landed CSV files

def split_csv_line(line: str) -> list:
    """Character-by-character CSV split: quoted fields, doubled quotes, null for empty."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            j += 1
            while j < n and line[j] != ",":
                j += 1
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j] if j > i else None)
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    return fields


def _int(v):
    import re
    if not re.fullmatch(r" *[+-]?[0-9]+ *", v):
        return None
    x = int(v.strip())
    return x if -2**31 <= x < 2**31 else None


def _dec(v, limit):
    import re
    from decimal import ROUND_HALF_UP, Decimal
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", v):
        return None
    x = Decimal(v.strip()).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return x if abs(x) < limit else None


TEXT = {"state": 50, "state_abbreviation": 2, "gender": 1, "mother_education_level": 255}
WIDE = ["state", "state_abbreviation", "year", "gender", "mother_education_level",
        "education_level_code", "births", "mother_average_age", "average_birth_weight"]


def type_row(fields: list):
    """(typed dict, ok) for the first nine fields of a data line."""
    out, ok = {}, len(fields) == 9
    for i, name in enumerate(WIDE):
        v = fields[i] if i < len(fields) else None
        if v is None:
            out[name] = None
            continue
        if name in TEXT:
            if len(v.rstrip(" ")) > TEXT[name]:
                ok = False
            out[name] = v[:TEXT[name]]
        elif name in ("year", "education_level_code", "births"):
            out[name] = _int(v)
            ok = ok and out[name] is not None
        else:
            out[name] = _dec(v, 100 if name == "mother_average_age" else 10000)
            ok = ok and out[name] is not None
    return out, ok


def import_files_in_order(files: dict, star: Star) -> dict:
    """``files``: name -> (landed_at, [(line_no, line)]).  Returns name -> (accepted, data_rows)."""
    out = {}
    for name, (landed, lines) in sorted(files.items(), key=lambda kv: (kv[1][0], kv[0])):
        rows, ok = [], True
        for no, line in sorted(lines):
            if no == 1:
                continue
            if line.endswith("\r"):
                line = line[:-1]
            if line == "":
                continue
            typed, good = type_row(split_csv_line(line))
            ok = ok and good
            rows.append(typed)
        if ok and not rules_for(rows, star):
            apply(rows, star)
            out[name] = (True, len(rows))
        else:
            out[name] = (False, len(rows))
    return out


def rule_counts(rows: list[dict], star: Star) -> dict:
    """Rows breaking each load rule within one delivery, judged against ``star``."""
    counts = Counter()
    for r in rows:
        for rule in rules_for_row(r, rows, star):
            counts[rule] += 1
    return dict(counts)


def rules_for_row(row: dict, rows: list[dict], star: Star) -> set[str]:
    """The load rules one row breaks, judged with the rest of its delivery."""
    names, labels = defaultdict(set), defaultdict(set)
    codes_by_name, codes_by_label = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["state_abbreviation"] is not None and r["state"] is not None:
            names[r["state_abbreviation"]].add(r["state"])
            codes_by_name[r["state"]].add(r["state_abbreviation"])
        if r["education_level_code"] is not None and r["mother_education_level"] is not None:
            labels[r["education_level_code"]].add(r["mother_education_level"])
            codes_by_label[r["mother_education_level"]].add(r["education_level_code"])
    keys = Counter(tuple(r[k] for k in KEY) for r in rows if all(r[k] is not None for k in KEY))
    return rules_for([row], star, names, labels, codes_by_name, codes_by_label, keys)
