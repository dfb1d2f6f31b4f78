"""Signatures of licences and rights notices.

A signature is matched against lower-cased words joined by single spaces.  The word
behind ``*`` is its keyword: the words before it have a fixed number, so a match is
tried only where the keyword stands.  Priority 3 names a licence and its version, 2 a
licence, 1 only mentions rights.  Weight is the confidence a match gives.
"""

from __future__ import annotations

# label: signatures of one licence, hand-written, named without a version.
NAMED = {
    "0bsd": ["zero clause *bsd", "bsd zero clause *license", "*0bsd"],
    "afl": ["academic free *license"],
    "apache": ["apache *license", "apache software *license", "*apache software foundation"],
    "apsl": ["apple public source *license"],
    "artistic": ["artistic *license", "*perl artistic"],
    "beerware": ["beer ware *license", "*beerware"],
    "blueoak": ["blue oak model *license"],
    "boost": ["boost software *license"],
    "bsd": ["bsd *license", "bsd style *license", "*redistribution and use in source and binary forms with or without modification"],
    "bsd-2-clause": ["bsd 2 clause *license", "simplified bsd *license", "freebsd *license", "2 clause *bsd", "*bsd 2 clause"],
    "bsd-3-clause": ["bsd 3 clause *license", "new bsd *license", "revised bsd *license", "modified bsd *license", "3 clause *bsd", "*bsd 3 clause"],
    "bsd-4-clause": ["bsd 4 clause *license", "original bsd *license", "4 clause *bsd", "*bsd 4 clause"],
    "bsl": ["business source *license"],
    "cc0": ["*cc0", "creative *commons zero", "creative *commons public domain dedication"],
    "cc": ["creative *commons(?: license)?"],
    "cddl": ["common development and distribution *license", "*cddl"],
    "cecill": ["*cecill(?: b| c)?"],
    "copyleft-next": ["*copyleft next"],
    "cpal": ["common public attribution *license"],
    "cpl": ["common public *license"],
    "ecl": ["educational community *license"],
    "elastic": ["elastic *license"],
    "epl": ["eclipse public *license"],
    "eupl": ["european union public *licen[cs]e", "*eupl"],
    "fair": ["fair *license"],
    "ftl": ["freetype project *license", "freetype *license"],
    "gfdl": ["gnu free documentation *license", "*gfdl"],
    "hpnd": ["historical permission notice and disclaimer *license"],
    "ipl": ["ibm public *license"],
    "isc": ["isc *license", "*permission to use copy modify and or distribute this software for any purpose with or without fee"],
    "libpng": ["libpng *license"],
    "lppl": ["latex project public *license", "*lppl"],
    "mit": ["mit *license", "expat *license", "x11 *license", "*permission is hereby granted free of charge to any person obtaining a copy"],
    "mpl": ["mozilla public *license"],
    "ms-pl": ["microsoft public *license"],
    "ms-rl": ["microsoft reciprocal *license"],
    "mulan": ["mulan permissive software *license", "*mulanpsl"],
    "ncsa": ["illinois ncsa open source *license", "illinois open source *license"],
    "npl": ["netscape public *license"],
    "odbl": ["open database *license", "*odbl"],
    "odc-by": ["open data commons attribution *license"],
    "ofl": ["sil open font *license", "open font *license"],
    "ogl": ["open government *licen[cs]e"],
    "openssl": ["openssl *license"],
    "osl": ["open software *license"],
    "php": ["php *license"],
    "pddl": ["public domain dedication and *license", "*pddl"],
    "postgresql": ["postgresql *license"],
    "psf": ["python software foundation *license", "python *license"],
    "qpl": ["q public *license"],
    "rpl": ["reciprocal public *license"],
    "ruby": ["ruby *license"],
    "sleepycat": ["sleepycat *license"],
    "sspl": ["server side public *license", "*sspl"],
    "tcl": ["tcl tk *license"],
    "unicode": ["unicode *license"],
    "unlicense": ["the *unlicense", "free and *unencumbered software released into the public domain"],
    "upl": ["universal permissive *license"],
    "vim": ["vim *license"],
    "w3c": ["w3c software notice and *license", "w3c *license"],
    "wtfpl": ["*wtfpl", "do what the fuck you want to public *license"],
    "zlib": ["zlib *license", "zlib libpng *license"],
    "zpl": ["zope public *license"],
}

# Versions of licences that are usually named with one; the words between name and number vary.
VERSIONS = {
    "afl": ["2 1", "3 0"], "apache": ["1 0", "1 1", "2 0"], "apsl": ["1 0", "2 0"], "artistic": ["1 0", "2 0"],
    "boost": ["1 0"], "bsl": ["1 1"], "cddl": ["1 0", "1 1"], "cpl": ["1 0"], "ecl": ["1 0", "2 0"],
    "elastic": ["2 0"], "epl": ["1 0", "2 0"], "eupl": ["1 0", "1 1", "1 2"], "gfdl": ["1 1", "1 2", "1 3"],
    "lppl": ["1 0", "1 2", "1 3"], "mpl": ["1 0", "1 1", "2 0"], "ofl": ["1 0", "1 1"], "ogl": ["1 0", "2 0", "3 0"],
    "osl": ["1 0", "2 0", "2 1", "3 0"], "php": ["3 0", "3 01"], "psf": ["2 0"], "zpl": ["1 1", "2 0", "2 1"],
}

# Short names that with a version can only mean the licence.
SHORT = ["afl", "apache", "apsl", "artistic", "cddl", "cpl", "ecl", "epl", "eupl", "gfdl", "lppl", "mpl", "ofl", "osl", "zpl"]

# SPDX identifiers that differ from the label.
SPDX = {"boost": "bsl", "bsl": "busl", "copyleft-next": "copyleft next", "mit": "(?:mit|x11)", "mulan": "mulanpsl", "ogl": "ogl(?: uk)?",
        "psf": "(?:psf|python)"}

# GNU licences: words of the name, versions.
GNU = {
    "gpl": (["gnu general public *license", "general public *license", "gnu *gpl", "*gpl"], ["1", "2", "3"]),
    "lgpl": (["gnu lesser general public *license", "gnu library general public *license", "lesser general public *license",
              "gnu *lgpl", "*lgpl"], ["2", "2 1", "3"]),
    "agpl": (["gnu affero general public *license", "affero general public *license", "gnu *agpl", "*agpl"], ["3"]),
}

# Attribution licences: short form, long form.
CC = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CC_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

# Rights statements that name no licence.
MENTIONS = {
    "reserved": ["all rights *reserved", "some rights *reserved"],
    "copyright": ["*copyright(?: c)?(?: by)? (?:19|20)[0-9]{2}", "*copyrighted material"],
    "public-domain": ["in the public *domain", "into the public *domain"],
    "proprietary": ["*proprietary and confidential", "*confidential and proprietary", "*unauthorized copying of this file"],
    "no-redistribution": ["may not be *reproduced", "may not be *redistributed"],
    "reuse": ["*reprinted with permission", "*reproduced with permission", "used with *permission"],
}

_VERSION = r"(?: agreement)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? "


def _dashed(version: str) -> str:
    return version.replace(" ", ".")


def spdx_names() -> list[dict]:
    """Licences as an SPDX expression names them: ``pattern, label``, longer names first."""
    found = []
    for label in NAMED:
        name = SPDX.get(label, label.replace("-", " "))
        found.append((name, label))
        found += [(f"{name} {v}", f"{label}-{_dashed(v)}") for v in VERSIONS.get(label, [])]
    return [{"pattern": f"^{name}(?= |$)", "label": label} for name, label in sorted(found, key=lambda f: (-len(f[0]), f))]


def rules() -> list[dict]:
    """All signatures as ``keyword, lead, pattern, priority, weight, label``."""
    found: list[tuple[str, int, float, str]] = []
    for label, signatures in NAMED.items():
        for s in signatures:
            found.append((label, 2, 0.8, s))
            for version in VERSIONS.get(label, []):
                found.append((f"{label}-{_dashed(version)}", 3, 1.0, s + _VERSION + version.replace(" 0", "(?: 0)?")))
                if s.endswith(" *license"):
                    for v in {version, version.removesuffix(" 0")}:
                        found.append((f"{label}-{_dashed(version)}", 3, 1.0, s.replace("*", f"v?{v} *")))
        if label in SHORT:
            for version in VERSIONS[label]:
                found.append((f"{label}-{_dashed(version)}", 3, 1.0, f"*{label} (?:version |v ?)?{version}"))
                found.append((f"{label}-{_dashed(version)}", 3, 1.0, f"*{label}v{version.replace(' 0', '(?: 0)?')}"))
    for label, (signatures, versions) in GNU.items():
        for s in signatures:
            found.append((label, 2, 0.8, s))
            for version in versions:
                found.append((f"{label}-{_dashed(version)}", 3, 1.0, s + _VERSION + version + "(?: 0)?"))
        for version in versions:
            found += [(f"{label}-{_dashed(version)}", 3, 1.0, f"*{label}{v}{version}(?: 0)?") for v in ("v", "")]
    for short, long in CC.items():
        for version in CC_VERSIONS:
            label = f"cc-{short}-{_dashed(version)}"
            found.append((label, 3, 1.0, f"*cc {short.replace('-', ' ')} {version}"))
            found.append((label, 3, 1.0, f"creative *commons {long}(?: license)?(?: version)? {version}"))
            found.append((label, 3, 1.0, f"*creativecommons org licenses {short.replace('-', ' ')} {version}"))
        found.append((f"cc-{short}", 2, 0.9, f"*cc {short.replace('-', ' ')}"))
        found.append((f"cc-{short}", 2, 0.9, f"creative *commons {long}"))
    for label, signatures in MENTIONS.items():
        found += [(label, 1, 0.5, s) for s in signatures]
    return [{"keyword": s.split("*")[1].split(" ")[0].split("(")[0].replace("licen[cs]e", "license"),
             "lead": s.split("*")[0].count(" "), "pattern": "^" + s.replace("*", "") + "(?= |$)",
             "priority": priority, "weight": weight, "label": label}
            for label, priority, weight, s in found]
