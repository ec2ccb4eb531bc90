"""Text templates for detecting license statements."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A ``license`` statement. Templates with the same ``wording`` are nearly identical, so only the best match is kept."""

    license: str
    wording: str
    text: str


# Standard notices and opening clauses of widely used licenses, labelled with their SPDX identifiers.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. {}THIS SOFTWARE IS PROVIDED BY"
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

TEMPLATES = (
    Template("all-rights-reserved", "reservation", "All rights reserved."),
    Template("MIT", "MIT name", "under the MIT License"),
    Template(
        "MIT",
        "MIT grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    Template("Apache-2.0", "Apache name", "Apache License, Version 2.0"),
    Template(
        "Apache-2.0",
        "Apache notice",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template("BSD-2-Clause", "BSD conditions", _BSD.format("")),
    Template("BSD-3-Clause", "BSD conditions", _BSD.format(_NO_ENDORSEMENT)),
    Template(
        "ISC",
        "ISC grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "MPL notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "CC0 name", "CC0 1.0 Universal"),
    *(
        Template(spdx_id, "GNU notice", _GNU_NOTICE.format(*parts))
        for spdx_id, parts in _GNU_LICENSES.items()
    ),
    *(
        Template(
            spdx_id, "GNU name", f"GNU {variant} Public License, version {version}"
        )
        for spdx_id, (variant, version) in _GNU_LICENSES.items()
    ),
    *(
        Template(f"CC-{code}-{version}", wording, text)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for wording, text in (
            ("CC code", f"CC {code} {version}"),
            ("CC name", f"Creative Commons {terms} {version}"),
        )
    ),
)
