"""Text templates for the names and notices of common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text to match and its label. A ``phrase`` must match in full, and every occurrence is reported."""

    label: str
    text: str
    phrase: bool = False


# Short phrases that signal terms of use in any context.
PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)

# Public licence names, with their official notices and opening clauses.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "agpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Affero General Public License as published by the Free Software Foundation""",
    ),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    Template("bsd", "BSD License"),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer.""",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nc-nd", "CC BY-NC-ND"),
    Template("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    Template("cc-by-nc-sa", "CC BY-NC-SA"),
    Template("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0"),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""",
    ),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.""",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "lgpl",
        """This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation""",
    ),
    Template("mit", "MIT License"),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
