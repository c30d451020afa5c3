"""Each licence is found by its own notices and not taken for a related one."""

import pytest

from ledgerloom.llm.license_alignment import LEAST_COVERAGE, RESERVED, TEMPLATES, LicenseScanner

SCANNER = LicenseScanner(TEMPLATES, LEAST_COVERAGE)


@pytest.mark.parametrize("name", TEMPLATES)
def test_notices_name_their_licence(name):
    for notice in TEMPLATES[name]:
        text = f"In this file the work of the people is to be seen. {notice} And so it is with all of the others in it."
        assert [(hit[0], hit[1]) for hit in SCANNER.scan(text)] == [(name, 1.0)]


def test_reserved_rights_and_other_versions():
    find = lambda text: [hit[0] for hit in SCANNER.scan(text)]
    assert find("Copyright 2020 A. Writer. All rights reserved.") == [RESERVED]
    assert find(f"Copyright 2020 A. Writer. All rights reserved. {TEMPLATES['BSD-2-Clause'][0]}") == ["BSD-2-Clause", RESERVED]
    assert find("Licensed under CC BY-SA 2.5.") == find("Licensed under the Apache License, Version 1.1") == []
    assert find("Licensed under the Apache License, Version 2") == ["Apache-2.0"]
