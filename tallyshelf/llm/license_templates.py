"""Notice and phrase templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A labeled license notice. ``text`` allows fuzzy matches; key phrases must match exactly."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def exact_phrase_template(label: str, text: str) -> Template:
    """Create a template that requires an exact phrase match."""
    return Template(label, text, (text,))


# Every occurrence of these phrases is counted.
BASE_PHRASES = (
    exact_phrase_template("cc-by", "cc by"),
    exact_phrase_template("gpl", "general public license"),
    exact_phrase_template("reserved", "all rights reserved"),
)

# Officially recommended notices for common public licenses, and their usual short forms.
NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms", "are permitted"),
    ),
    exact_phrase_template("cc-by-nc", "CC BY-NC"),
    exact_phrase_template("cc-by-nd", "CC BY-ND"),
    exact_phrase_template("cc-by-sa", "CC BY-SA"),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("creative commons attribution",),
    ),
    Template(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons attribution noncommercial",),
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0",)),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    Template(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("gnu general public license", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    Template(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("gnu general public license", "version 3"),
    ),
    exact_phrase_template("agpl", "GNU Affero General Public License"),
    exact_phrase_template("lgpl", "GNU Lesser General Public License"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("permission to use", "with or without fee is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
