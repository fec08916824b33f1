"""Templates for common license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The text of a license notice and the ``label`` assigned to its matches.

    With ``key_phrases``, ``wording`` is fuzzy-matched, but each key phrase must match exactly within the notice.
    Without them, the entire ``wording`` must match exactly.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Creative Commons license terms: abbreviation to full name.
_CREATIVE_COMMONS_TERMS = {
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# GNU licenses as (label, name, version).
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "version 2"),
    ("gpl-3.0", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "version 3"),
    ("agpl-3.0", "GNU Affero General Public License", "version 3"),
)
_GNU_WORDINGS = (
    "licensed under the {name}, {version}",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
    "Foundation, either {version} of the License",
)

STANDARD_TEMPLATES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0"),
    Template("cc-by", "Creative Commons Attribution"),
    *(Template(f"cc-{abbrev}", f"CC {abbrev}") for abbrev in _CREATIVE_COMMONS_TERMS),
    *(
        Template(f"cc-{abbrev}", f"Creative Commons {name}")
        for abbrev, name in _CREATIVE_COMMONS_TERMS.items()
    ),
    *(
        Template(label, wording.format(name=name, version=version), (name, version))
        for label, name, version in _GNU_LICENSES
        for wording in _GNU_WORDINGS
    ),
)
