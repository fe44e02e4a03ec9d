"""Licence families supported by the scan, with their common names and excerpts from their public notices and texts."""

from dataclasses import dataclass

# Format strings for statements that declare a licence by name.
STATEMENTS = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "Distributed under the {}",
    "Available under the terms of the {}",
    "This work is licensed under a {}",
    "This work is licensed under the {}",
    "SPDX-License-Identifier: {}",
)

# Negative examples that mention licences or rights without granting or reserving any.
HARD_NEGATIVES = (
    "You need a valid driving licence to rent a car.",
    "The bar lost its license to sell alcohol under the new law.",
    "The prisoners were released under the terms of the treaty.",
    "She studied at MIT and later joined the general public health service.",
    "The Apache web server, version 2.0, was released in 2002.",
    "All seats are reserved, and human rights are on the agenda.",
    "The committee compared several software licenses and made no choice.",
    "This work is part of a series on copyright in the public domain of science.",
    "Version 3 of the program is free to try for thirty days.",
)


@dataclass(frozen=True)
class LicenceFamily:
    """A licence family with its common ``names`` and the ``passages`` that identify it without a name."""

    label: str
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()

    @property
    def templates(self) -> list[str]:
        return [
            statement.format(name) for name in self.names for statement in STATEMENTS
        ] + list(self.passages)


def _build_cc_family(code: str, terms: str) -> LicenceFamily:
    names = (
        f"CC {code}",
        f"CC {code} 3.0",
        f"CC {code} 4.0",
        f"Creative Commons {terms} 4.0 International License",
    )
    return LicenceFamily(f"CC-{code}", (*names, f"Creative Commons {terms} License"))


def _build_gnu_family(
    code: str, title: str, versions: tuple[str, ...]
) -> LicenceFamily:
    versioned_names = (
        name
        for version in versions
        for name in (f"{title}, version {version}", f"{code}-{float(version)}")
    )
    notice = (
        f"you can redistribute it and/or modify it under the terms of the {title} as published by the "
        "Free Software Foundation"
    )
    return LicenceFamily(
        code,
        (title, f"GNU {code}", *versioned_names),
        (notice, f"You should have received a copy of the {title}"),
    )


FAMILIES = (
    LicenceFamily(
        "MIT",
        ("MIT", "MIT License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    LicenceFamily(
        "Apache",
        (
            "Apache-2.0",
            "Apache License",
            "Apache License 2.0",
            "Apache License, Version 2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        ),
    ),
    LicenceFamily(
        "BSD",
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD 3-Clause License"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    LicenceFamily(
        "ISC",
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    LicenceFamily(
        "MPL",
        ("MPL-2.0", "Mozilla Public License", "Mozilla Public License, version 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    _build_gnu_family("GPL", "GNU General Public License", ("2", "3")),
    _build_gnu_family("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    _build_gnu_family("AGPL", "GNU Affero General Public License", ("3",)),
    _build_cc_family("BY", "Attribution"),
    _build_cc_family("BY-SA", "Attribution-ShareAlike"),
    _build_cc_family("BY-ND", "Attribution-NoDerivatives"),
    _build_cc_family("BY-NC", "Attribution-NonCommercial"),
    _build_cc_family("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    _build_cc_family("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    LicenceFamily(
        "public-domain",
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
    LicenceFamily(
        "all-rights-reserved",
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced, distributed or transmitted in any form or by any means "
            "without the prior written permission of the publisher.",
        ),
    ),
)
