"""A small labelled table for learning what personal data looks like inside a sentence.

Each line is one text; ``{kind|words}`` marks a piece of personal data.  All
people, numbers and keys are invented.
"""

EXAMPLES = """
Write to {email|jane.doe@example.org} before noon.
You can reach {email|sam at example dot com} for help.
mail: {email|lee (at) example (dot) net} or visit us
contact {email|o.berg [at] example [dot] org} today
Email {email|kim_99@mail.example.com}, then wait for an answer.
my address is {email|r.fox at mail dot example dot org} thanks
Send it to {email|ana AT example DOT com} please
mail it to {email|tom at example dot org} tonight
it is {email|nina at mail dot example dot com} for me
Ask {email|paul at example dot net} about it.
my mail is {email|eva at web dot example dot org} or ring
{email|otto at example dot com} has the keys
We met at noon and the dot on the map was red.
They looked at the dot and at the line.
She is at home at 7 and at work at 9.
Call {phone|+1 (212) 555-0147} after six.
Call {phone|(415) 555-0123} or ask at the desk.
phone: {phone|415-555-0188} ext 12
Tel. {phone|020 7946 0018} weekdays only
tel {phone|0049 30 5550 0199} from 9 to 5
My number is {phone|303 555 0162} in case you are late.
fax {phone|(0)30 5550 0177}, open until 18:00
ring {phone|212.555.0139} and ask for Lee
the office {phone|+44 20 7946 0958} is closed
text me {phone|6465550110} tonight
or {phone|(702) 555-0144} in the evening
Pay with {card|4111 1111 1111 1111} today.
card {card|5500-0000-0000-0004} expires 04/27
The card {card|4111.1111.1111.1111} was refused.
Visa {card|4012888888881881} on file
card no. {card|3782 822463 10005} is lost
number {card|4111/1111/1111/1111} in the log
cards {card|4222222222222} and more words
paid by {card|6011000990139424} in two parts
and {card|5105105105105100} of the list
Login from {ip|192.0.2.17} failed.
host {ip|198.51.100.7} is down
from {ip|203[.]0[.]113[.]9} at 10:42
blocked {ip|203.0.113.250} for a day
on {ip|192.0.2.44}, port 8080
token = "{secret|9f86d081884c7d659a2feaa0c55ad015a3bf4f1b}" in the file
the token = "{secret|0b4e7a0e5fe84ad35fb5f95b9ceeac79aa11bb22}" leaked
TOKEN = "{secret|4C9A82CE72CA2519F38D0AF0ABBB4CECB9FCECA9}" !!
api_key: {secret|sk3v9Qm27LxPz81TnB5wYc60RfUj4HdA} is set
export KEY={secret|q7Zt1Lw94XbNv38KcMy52PhRd06GsJfE} first
password {secret|x8Kq2vN5tR7wZ3mB9pL4} was shared
secret = "{secret|e3b0c44298fc1c149afbf4c8996fb92427ae41e4}"
Version 2.10.4 came out in 2019.
Licensed under CC BY-NC 4.0 since 2013.
See section 3.2.1 and table 14 on page 120.
It cost 1,299.00 dollars, or 1.150,00 euros.
In 1998 about 120000 people lived there.
From 2001 to 2015 it grew by 3.5 percent.
The match ended 3-2 after 120 minutes.
On 2024-05-17 at 10:42:07 the job began.
Order 100234 has 3 items of 250 g each.
ISBN 978-3-16-148410-0 is out of print.
The year 1984 and the number 42 are famous.
| 12 | 450 | 3.75 | total | 466 |
| name | 2020 | 2021 | 2022 |
1. First of all, read this. 2. Then go on.
Room 204, floor 2, house 17b, block C4.
GNU General Public License, version 3.
if x1 == 10 and y2 > 200: return 0
commit 3f2a19c fixed issue 4521 in v1.8.2
color #ff8800 and size 1920x1080 px
5000000000 stars and 12345678901 grains of sand
Run 20240517104207 took 86400 seconds.
the and of to in that it was for on are with as at be
a man and his dog went to the sea, and that was all.
This is a plain line of words without any numbers.
Und die Leute gingen nach Hause, als es dunkel war.
Los hombres y las mujeres fueron a la casa de la playa.
Les gens sont allés à la maison avec le chien.
HELLO!! READ THIS NOW!! IT IS FREE!!
What??? No... *** ### $$$ %%% &&&
Home | About | Contact | Login | Help
The list: one, two, three; four: five.
See https://example.org/a/b?id=1234567 for more.
"Well," he said, "that is the end (of the story)."
"""
