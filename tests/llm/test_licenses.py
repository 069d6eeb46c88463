"""Licences told apart as headers and as licence files, and inherited."""

import pytest

from tickerlake.llm.licenses import HEADERS, TEXTS, license_scan

CODE = "\n\nint main(void)\n{\n    return 0;\n}\n" * 30
# Each licence as a source file states it; GNU headers differ in one number.
STATED = {n: HEADERS.get(n) or (TEXTS / f"{n}.txt").read_text().split("\n", 2)[2] for n in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC")}


def commented(text, sign):
    return "\n".join(f"{sign} {line}".rstrip() for line in f"frob.c - reads frobs, part 2 of 3\nCopyright (C) 1999, 2003 Jo Doe\n\n{text}".split("\n"))


@pytest.fixture(scope="module")
def found(spark):
    files = []
    for name, text in STATED.items():
        files += [(f"hash/{name}.py", commented(text, "#") + CODE), (f"star/{name}.c", "/*\n" + commented(text, " *") + "\n */" + CODE), (f"plain/{name}.h", f"/* {text} */{CODE}")]
        whole = (TEXTS / f"{name}.txt").read_text().replace("<copyright holders>", "Jo Doe and others")
        files += [(f"{name}/COPYING", whole.replace("\n", "\r\n")), (f"{name}/src/deep/a.c", CODE), (f"{name}/src/b.c", None)]
    files += [(f"start/{name}/COPYING", (TEXTS / f"{name}.txt").read_text()[:2500]) for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "Apache-2.0", "MPL-2.0")]
    files += [("untitled/MIT/LICENSE", STATED["MIT"]), ("untitled/BSD-3-Clause/LICENSE.txt", STATED["BSD-3-Clause"]), ("none/LICENSE", "You need a license to fish here.\n" * 50), ("none/a.c", "# License\n" + CODE)]
    return {r.path: (r.license, r.found_in) for r in license_scan(spark.createDataFrame(files, "path string, text string")).collect()}


def test_headers_of_many_lines_name_their_licence(found):
    got = {p: v[0] for p, v in found.items() if p.split("/")[0] in ("hash", "star", "plain")}
    assert len(got) == 3 * len(STATED) and got == {p: p.split("/")[1].rsplit(".", 1)[0] for p in got}


def test_whole_licence_files_hold_for_the_folders_below(found):
    for name in STATED:
        assert found[f"{name}/COPYING"] == (name, f"{name}/COPYING")
        assert found[f"{name}/src/deep/a.c"] == found[f"{name}/src/b.c"] == (name, name)


def test_licence_files_without_title_or_end(found):
    got = {p: v[0] for p, v in found.items() if p.split("/")[0] in ("start", "untitled")}
    assert len(got) == 7 and got == {p: p.split("/")[1] for p in got}
    assert found["none/LICENSE"] == found["none/a.c"] == (None, None)
