"""Even-odd regions as signed edges, and exact areas from them, all inside the JVM.

A region is turned into edges that run from left to right, each with a sign ``s``: +1 where
the region lies below the edge and -1 where it lies above. Seen along any vertical line the
signs alternate, so whether a point is inside is the sum of the signs above it. Areas,
centroids and overlaps then are sums over edges, with nothing to clip:

* the area is the sum of the signed trapezoids under the edges;
* two regions overlap by the sum, over pairs of edges, of the signed area under the lower one.

A polygon of one ring that never meets itself takes its signs from the ring's direction. All
others (holes, several parts, rings that touch, overlap or cross) are cut at every vertex and
crossing, and each piece gets its sign from the number of pieces above it. Work per polygon
grows with the square of its number of edges.
"""

from __future__ import annotations

from sitefeatures.functions import geometry as G

# Areas below this share of the summed magnitudes are rounding noise.
NOISE = 1e-13


def let_sql(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _side_sql(e: str, px: str, py: str) -> str:
    return f"(({e}.bx - {e}.ax) * ({py} - {e}.ay) - ({e}.by - {e}.ay) * ({px} - {e}.ax))"


def _self_meeting_sql(edges: str) -> str:
    """Whether two edges that are not neighbours in their ring share a point."""
    e, i, f, b = (G._v(n) for n in "eifb")
    others = f"slice({edges}, {i} + 3, greatest(size({edges}) - {i} - CASE WHEN {i} = 0 THEN 3 ELSE 2 END, 0))"
    boxes = " AND ".join(f"least({p}.a{c}, {p}.b{c}) <= greatest({q}.a{c}, {q}.b{c})"
                         for p, q in ((e, f), (f, e)) for c in "xy")
    apart = " AND ".join(f"signum({_side_sql(p, f'{q}.ax', f'{q}.ay')}) * signum({_side_sql(p, f'{q}.bx', f'{q}.by')}) <= 0"
                         for p, q in ((e, f), (f, e)))
    return f"exists(transform({edges}, ({e}, {i}) -> exists({others}, {f} -> {boxes} AND {apart})), {b} -> {b})"


def _edge_struct(x0: str, y0: str, x1: str, y1: str, s: str) -> str:
    return f"named_struct('x0', {x0}, 'y0', {y0}, 'x1', {x1}, 'y1', {y1}, 's', {s})"


def height_sql(e: str, x: str) -> str:
    """Height of a left-to-right edge at ``x``, exact at both ends."""
    return f"CASE WHEN {x} = {e}.x1 THEN {e}.y1 ELSE {e}.y0 + ({e}.y1 - {e}.y0) * (({x} - {e}.x0) / ({e}.x1 - {e}.x0)) END"


def _rightward_sql(edges: str, sign: str) -> str:
    """Edges that are not vertical, from left to right; ``sign`` is that of edges running left."""
    e, v = G._v("e"), G._v("v")
    return (f"transform(filter({edges}, {v} -> {v}.ax != {v}.bx), {e} -> CASE WHEN {e}.ax < {e}.bx "
            f"THEN {_edge_struct(f'{e}.ax', f'{e}.ay', f'{e}.bx', f'{e}.by', f'-({sign})')} "
            f"ELSE {_edge_struct(f'{e}.bx', f'{e}.by', f'{e}.ax', f'{e}.ay', sign)} END)")


def _by_direction_sql(edges: str) -> str:
    acc, e, total = G._v("acc"), G._v("e"), G._v("t")
    ox, oy = f"element_at({edges}, 1).ax", f"element_at({edges}, 1).ay"
    turn = (f"signum(aggregate({edges}, 0.0D, ({acc}, {e}) -> {acc} + ({e}.ax - {ox}) * ({e}.by - {oy}) "
            f"- ({e}.bx - {ox}) * ({e}.ay - {oy})))")
    return let_sql(turn, total, _rightward_sql(edges, total))


def _by_count_sql(edges: str) -> str:
    """Edges cut at all vertices and crossings, signed by the number of pieces above."""
    lines, xs, cut = G._v("lines"), G._v("xs"), G._v("cut")
    l, i, m, d, v, w = (G._v(n) for n in "limdvw")
    lo, hi = f"greatest({l}.x0, {m}.x0)", f"least({l}.x1, {m}.x1)"
    gap = (f"named_struct('lo', {lo}, 'hi', {hi}, 'a', ({height_sql(m, lo)}) - ({height_sql(l, lo)}), "
           f"'b', ({height_sql(m, hi)}) - ({height_sql(l, hi)}))")
    near = f"filter(slice({lines}, {i} + 2, size({lines})), {m} -> {lo} < {hi})"
    crossings = (f"flatten(transform({lines}, ({l}, {i}) -> transform(filter(transform({near}, {m} -> {gap}), "
                 f"{d} -> signum({d}.a) * signum({d}.b) < 0), {d} -> {d}.lo + ({d}.hi - {d}.lo) * ({d}.a / ({d}.a - {d}.b)))))")
    all_x = (f"array_sort(array_distinct(concat(transform({lines}, {v} -> {v}.x0), transform({lines}, {v} -> {v}.x1), "
             f"{crossings})))")
    k, own, x, j, p, q = (G._v(n) for n in ("k", "own", "x", "j", "p", "q"))
    piece = (f"named_struct('x0', {x}, 'y0', {height_sql(l, x)}, 'x1', {own}[{j} + 1], "
             f"'y1', {height_sql(l, f'{own}[{j} + 1]')}, 'k', {k})")
    pieces = (f"flatten(transform({lines}, ({l}, {k}) -> "
              + let_sql(f"filter({xs}, {w} -> {w} >= {l}.x0 AND {w} <= {l}.x1)", own,
                        f"transform(slice({own}, 1, size({own}) - 1), ({x}, {j}) -> {piece})") + "))")
    above = (f"size(filter({cut}, {q} -> {q}.x0 = {p}.x0 AND ({q}.y0 + {q}.y1 > {p}.y0 + {p}.y1 "
             f"OR ({q}.y0 + {q}.y1 = {p}.y0 + {p}.y1 AND {q}.k > {p}.k))))")
    signed = (f"transform({cut}, {p} -> "
              + _edge_struct(f"{p}.x0", f"{p}.y0", f"{p}.x1", f"{p}.y1", f"CASE WHEN {above} % 2 = 0 THEN 1.0D ELSE -1.0D END") + ")")
    return let_sql(_rightward_sql(edges, "0.0D"), lines, let_sql(all_x, xs, let_sql(pieces, cut, signed)))


def signed_edges_sql(geom: str) -> str:
    """``array<struct<x0, y0, x1, y1, s>>`` of the even-odd region inside a polygon's rings."""
    edges, e = G._v("edges"), G._v("e")
    moving = f"filter({G.polygon_edges_sql(geom)}, {e} -> {e}.ax != {e}.bx OR {e}.ay != {e}.by)"
    return let_sql(moving, edges, f"CASE WHEN size({edges}) = 0 THEN {_rightward_sql(edges, '0.0D')} "
                                  f"WHEN size({geom}) = 1 AND NOT {_self_meeting_sql(edges)} "
                                  f"THEN {_by_direction_sql(edges)} ELSE {_by_count_sql(edges)} END")


def area_centroid_sql(edges: str) -> str:
    """``struct<area, cx, cy>`` of signed edges; no area gives 0 and a null centre."""
    acc, e, o, t = (G._v(n) for n in ("acc", "e", "o", "t"))
    h, u0, u1 = f"({e}.x1 - {e}.x0)", f"({e}.x0 - {o}.x0)", f"({e}.x1 - {o}.x0)"
    v0, v1 = f"({e}.y0 - {o}.y0)", f"({e}.y1 - {o}.y0)"
    zero = "named_struct('a', 0.0D, 'm', 0.0D, 'x', 0.0D, 'y', 0.0D)"
    sums = (f"aggregate({edges}, {zero}, ({acc}, {e}) -> named_struct("
            f"'a', {acc}.a + {e}.s * {h} * ({v0} + {v1}) / 2, 'm', {acc}.m + {h} * (abs({v0}) + abs({v1})) / 2, "
            f"'x', {acc}.x + {e}.s * {h} * (2 * {u0} * {v0} + {u0} * {v1} + {u1} * {v0} + 2 * {u1} * {v1}) / 6, "
            f"'y', {acc}.y + {e}.s * {h} * ({v0} * {v0} + {v0} * {v1} + {v1} * {v1}) / 6))")
    some = f"{t}.a > {NOISE!r}D * {t}.m"
    found = let_sql(sums, t, f"named_struct('area', CASE WHEN {some} THEN {t}.a ELSE 0.0D END, "
                             f"'cx', CASE WHEN {some} THEN {o}.x0 + {t}.x / {t}.a END, "
                             f"'cy', CASE WHEN {some} THEN {o}.y0 + {t}.y / {t}.a END)")
    none = "named_struct('area', 0.0D, 'cx', CAST(NULL AS DOUBLE), 'cy', CAST(NULL AS DOUBLE))"
    return f"CASE WHEN size({edges}) = 0 THEN {none} ELSE {let_sql(f'element_at({edges}, 1)', o, found)} END"


def overlap_area_sql(a: str, b: str, box: str, whole: str) -> str:
    """Area shared by two regions of signed edges ``a`` and ``b``.

    ``box`` is the bounding box of ``b`` and ``whole`` its area, which is the answer (or 0)
    when no edge of ``a`` enters the box: such pairs are not compared edge by edge.
    """
    near, n, m, acc, acc2, e, f, d, g = (G._v(x) for x in ("near", "n", "m", "acc", "acc", "e", "f", "d", "g"))
    reach = (f"filter({a}, {n} -> {n}.x0 < {box}.maxx AND {n}.x1 > {box}.minx "
             f"AND greatest({n}.y0, {n}.y1) > {box}.miny)")
    # The share of the box's width with more edges above that enclose than that end the region.
    covered = (f"aggregate({near}, 0.0D, ({acc}, {e}) -> {acc} + {e}.s * (least({e}.x1, {box}.maxx) "
               f"- greatest({e}.x0, {box}.minx))) / greatest({box}.maxx - {box}.minx, 1e-300D)")
    lo, hi = f"greatest({e}.x0, {f}.x0)", f"least({e}.x1, {f}.x1)"
    ends = (f"named_struct('h', {hi} - {lo}, 'a', ({height_sql(e, lo)}) - {box}.miny, 'b', ({height_sql(e, hi)}) - {box}.miny, "
            f"'c', ({height_sql(f, lo)}) - {box}.miny, 'd', ({height_sql(f, hi)}) - {box}.miny)")
    under = (f"CASE WHEN {g}.a <= {g}.c AND {g}.b <= {g}.d THEN ({g}.a + {g}.b) / 2 "
             f"WHEN {g}.a >= {g}.c AND {g}.b >= {g}.d THEN ({g}.c + {g}.d) / 2 "
             f"ELSE ({g}.a + {g}.b) / 2 - pow(least({g}.c - {g}.a, {g}.d - {g}.b), 2) "
             f"/ (2 * abs({g}.c - {g}.a - {g}.d + {g}.b)) END")
    pair = f"{e}.s * {f}.s * " + let_sql(ends, g, f"{g}.h * ({under})")
    edge_sum = (f"aggregate({near}, 0.0D, ({acc}, {e}) -> {acc} + aggregate({b}, 0.0D, ({acc2}, {f}) -> {acc2} + "
                f"CASE WHEN {lo} < {hi} THEN {pair} ELSE 0.0D END))")
    share = G._v("share")
    apart = let_sql(covered, share, f"CASE WHEN {share} < 1e-12D THEN 0.0D WHEN {share} > 1 - 1e-12D THEN {whole} "
                                    f"ELSE {edge_sum} END")
    return let_sql(reach, near, f"CASE WHEN exists({near}, {m} -> least({m}.y0, {m}.y1) < {box}.maxy) "
                                f"THEN {edge_sum} ELSE {apart} END")
