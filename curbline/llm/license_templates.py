"""Text templates for detecting common licence notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. If `base` is set, each exact match position is also reported."""

    label: str
    text: str
    base: bool = False


# Short licence names and the opening sentences of standard licence notices.
TEMPLATES = (
    Template("mit", "under the MIT license", base=True),
    Template("apache-2", "Apache License, Version 2", base=True),
    Template("cc-by-nc", "CC BY-NC", base=True),
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl", "GNU General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    Template("mpl-2", "Mozilla Public License, v. 2.0"),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
