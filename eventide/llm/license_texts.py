"""License notices to look for: the short lines that documents carry and the
texts that go with code. Notices of different licenses may differ in one word, so
most come with phrases that a match must hold word for word."""

#: Creative Commons licenses and their versions.
CC_TERMS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")
CREATIVE_COMMONS = {f"CC-{terms}-{version}": f"CC {terms} {version}" for terms in CC_TERMS for version in CC_VERSIONS}

TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "MIT": "Released under the MIT License.",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "GPL-1.0": "This work is licensed under the GNU General Public License, version 1.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 header": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    "GPL-2.0-only header": """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License version 2 as published by the Free Software Foundation.""",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-2.1 header": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
        option) any later version.""",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "MPL-2.0": "This work is licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSD-3-Clause text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-2-Clause text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "ISC": "Released under the ISC License.",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{name: f"Licensed under {title}." for name, title in CREATIVE_COMMONS.items()},
}

#: What a match must hold to be this license and no other.
TELLING = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "Apache-2.0 header": ["Apache License, Version 2.0"],
    "MIT": ["MIT License"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-2.0 header": ["GNU General Public License", "version 2 of"],
    "GPL-2.0-only header": ["GNU General Public License version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "GPL-3.0 header": ["GNU General Public License", "version 3 of"],
    "LGPL-2.1": ["Lesser General Public License, version 2.1"],
    "LGPL-2.1 header": ["Lesser General Public License", "version 2.1 of"],
    "LGPL-3.0": ["Lesser General Public License, version 3"],
    "LGPL-3.0 header": ["Lesser General Public License", "version 3 of"],
    "AGPL-3.0": ["Affero General Public License, version 3"],
    "AGPL-3.0 header": ["Affero General Public License", "version 3 of"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "MPL-2.0 header": ["Mozilla Public License, v. 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause"],
    "ISC": ["ISC License"],
    **{name: [title] for name, title in CREATIVE_COMMONS.items()},
}
