"""Wording of common licenses as marked-up templates.

``<<beginOptional>>`` to ``<<endOptional>>`` encloses words that may be missing; ``<<var;name=...;words=1-3>>`` stands
for one to three words of any kind.  All other words are mandatory.
"""

# Short mentions: label by phrase.
MENTIONS = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
}

# (label, template).  A label can have several templates.
TEMPLATES = (
    ("apache-2.0", "Apache License<<beginOptional>>,<<endOptional>> Version 2.0"),
    ("gpl-2.0", "General Public License<<beginOptional>> as published by the Free Software Foundation<<endOptional>>"
                "<<beginOptional>>; either<<endOptional>>, version 2"),
    ("gpl-3.0", "General Public License<<beginOptional>> as published by the Free Software Foundation<<endOptional>>"
                "<<beginOptional>>, either<<endOptional>>, version 3"),
    ("lgpl", "Lesser General Public License"),
    ("agpl", "Affero General Public License"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "CC BY 3.0"),
    ("cc-by", "Creative Commons Attribution <<beginOptional>>3.0<<endOptional>> <<beginOptional>>4.0<<endOptional>>"
              "<<beginOptional>>International<<endOptional>> License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, <<var;name=v;words=1-1>> 2.0"),
    ("mit-text", """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name=software;words=1-8>> and associated documentation files (the "<<var;name=short;words=1-3>>"), to deal
        in the <<var;name=short;words=1-3>> without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the <<var;name=short;words=1-3>>, and to
        permit persons to whom the <<var;name=short;words=1-3>> is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the
        <<var;name=short;words=1-3>>."""),
    ("isc-text", """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for
        any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""),
    ("bsd-text", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution."""),
    ("apache-notice", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at <<var;name=address;words=3-12>> Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("gpl-notice", """This program is free software<<beginOptional>>:<<endOptional>> you can
        redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free
        Software Foundation"""),
)
