"""Even-odd areas measured along vertical lines, without any of the library's geometry."""


def square(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def _height(line, x):
    (x0, y0), (x1, y1) = line
    return y0 + (y1 - y0) * (x - x0) / (x1 - x0)


def _spans(polygon, x):
    heights = sorted(_height((a, b), x) for r in polygon for a, b in zip(r, r[1:]) if (a[0] <= x) != (b[0] <= x))
    return list(zip(heights[::2], heights[1::2]))


def covered_area(polygons, wanted):
    """Area of the ground where ``wanted(set of polygon numbers)`` holds."""
    lines = [(a, b) for p in polygons for r in p for a, b in zip(r, r[1:]) if a[0] != b[0]]
    stops = {point[0] for line in lines for point in line}
    for i, a in enumerate(lines):
        for b in lines[:i]:
            left, right = max(min(a)[0], min(b)[0]), min(max(a)[0], max(b)[0])
            if left < right:
                d0, d1 = (_height(a, x) - _height(b, x) for x in (left, right))
                if d0 * d1 < 0:
                    stops.add(left + (right - left) * d0 / (d0 - d1))
    total = 0.0
    for x0, x1 in zip(sorted(stops), sorted(stops)[1:]):
        middle = (x0 + x1) / 2
        spans = [_spans(p, middle) for p in polygons]
        heights = sorted({y for s in spans for span in s for y in span})
        for y0, y1 in zip(heights, heights[1:]):
            inside = {i for i, s in enumerate(spans) if any(low <= y0 and y1 <= high for low, high in s)}
            total += (x1 - x0) * (y1 - y0) * bool(wanted(inside))
    return total
