"""Notices and texts of common licences that scans look for by default.

Words in brackets tell a licence from similar ones. A notice must hold them as
they are, in a row.
"""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU = {
    "GPL-2.0": "General Public License, version 2",
    "GPL-3.0": "General Public License, version 3",
    "LGPL-2.1": "Lesser General Public License, version 2.1",
    "LGPL-3.0": "Lesser General Public License, version 3",
    "AGPL-3.0": "Affero General Public License, version 3",
}

NOTICES = {
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0].",
    "MIT": "Released under the [MIT] License.",
    "ISC": "Released under the [ISC] License.",
    "BSD": "Released under the [BSD] License.",
    "BSD-2-Clause": "Released under the [BSD 2-Clause] License.",
    "BSD-3-Clause": "Released under the [BSD 3-Clause] License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
}
NOTICES |= {name: f"This work is licensed under the GNU [{title}]." for name, title in _GNU.items()}
NOTICES |= {f"CC-{short}-4.0": f"Licensed under [CC {short} 4.0]." for short in _CREATIVE_COMMONS}

#: Other wordings of the same notices.
WORDINGS = {name: [f"Licensed under the GNU [{title}].", f"Licensed under the [{name.split('-')[0]} v{title.split()[-1]}]."] for name, title in _GNU.items()}
WORDINGS |= {f"CC-{short}-4.0": [f"This work is licensed under a Creative Commons [{title} 4.0] International License."] for short, title in _CREATIVE_COMMONS.items()}

TEXTS = {
    "Apache-2.0 header": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "MIT text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC text": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "GPL header": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "BSD conditions": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
}
