"""Generate exports for a small company with far more data quality issues than real ones.

All people and corrupted values are synthetic. The data is skewed: one hot employee number
accounts for about a third of each table keyed by employee.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from crewbook.sources.schemas import EXPORT_HEADERS
from tests.rows import make_timestamp

HOT_EMPLOYEE_NO = 1
EMPLOYEE_NUMBERS = [-7, 0, *range(1, 60), 2**40, 2**63 - 1]

BAD_DATES = [
    None,
    "",
    "0000-00-00",
    "2022-02-30",
    "2022-1-5",
    " 2022-01-05",
    "2022-01-05\n",
    "2022",
    "2022-01-05T00",
    "13/1/2022",
    "2/29/2021",
    "1/5/22",
    "\\N",
    "٢٠٢٢-01-05",
]
BAD_CLOCKS = [
    None,
    "",
    "24:00:00",
    "8:60",
    "8",
    "08:00:60",
    " 08:00",
    "08:00\n",
    "8:5",
    "--:--",
]
EDGE_CASE_HOURS = [
    None,
    "",
    " ",
    "8h",
    "1d",
    "8f",
    "7,5",
    "08:30",
    "nan",
    "Infinity",
    "1e999",
    "0x1p3",
    "\t8",
    "8\n",
    "1 2",
    "+",
    ".",
    "e1",
    "24",
    "24.01",
    "-0",
    "-3",
    " 7.5 ",
    "+8.",
    ".5",
    "8e0",
    "1.25E1",
    "7.125",
    "300",
    "0.00",
]
PHRASES = [
    "Clinic visit",
    "clinic  visit",
    "Bus did not run",
    "Café",
    "-",
    "ab",
    "N/A",
    "😀 day",
]
REMARKS = [
    *PHRASES,
    None,
    "",
    "\\N",
    "nan",
    " ",
    "Clinic vsit",
    "CLINIC\tVISIT",
    "Cafe",
    "a",
    "x",
    "😀 dy",
    "Bus did not run, form was late",
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "end\r",
    "C:\\forms\\",
    " padded ",
    "#note",
    '"',
    "long " * 900,
]


class _MessyDataGenerator(random.Random):
    def mostly(self, default, alternatives: list, alternative_rate: float = 0.15):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def number(self):
        return (
            HOT_EMPLOYEE_NO
            if self.random() < 1 / 3
            else self.mostly(self.choice(EMPLOYEE_NUMBERS[:30]), [None, 900, 901])
        )

    def day(self) -> date:
        return date(2021, 12, 20) + timedelta(
            self.mostly(self.randrange(25), [50, 51, 52, 130, 400])
        )

    def us_date(self, min_year: int) -> str:
        valid_date = f"{self.randint(1, 12)}/{self.randint(1, 28)}/{self.randint(min_year, 2022)}"
        return self.mostly(valid_date, [*BAD_DATES, "02/03/2020", "x9999"])

    def clock(self, hour: int) -> str:
        hour = self.mostly(hour, list(range(24)))
        minute = self.choice([0, 0, 7, 22, 30, 59])
        valid_time = self.choice(
            [
                f"{hour}:{minute:02}",
                f"{hour:02}:{minute:02}:{self.choice([0, 18, 30]):02}",
            ]
        )
        return self.mostly(valid_time, BAD_CLOCKS, 0.05)

    def person(self, employee_no) -> dict:
        null_markers = ["0000-00-00", "0000-00-00", "\\N"]
        return {
            "employee_no": employee_no,
            "employee_code": self.mostly(
                f"W-{self.randrange(160)}", [None, "", "\\N", "NA"]
            ),
            "full_name": self.choice(
                ["Ann Example", " ann \t EXAMPLE", "Änn Example", "Bo", " ", None]
            ),
            "title": self.choice(
                ["Mr", "Ms", "Miss", "Single", "Married", ' Dr, "x"', "None", None]
            ),
            "gender": self.mostly(
                self.choice(["Male", "Female"]), [None, "male", "Male "]
            ),
            "marital_status": self.mostly(
                self.choice(["Single"] * 5 + ["Married"]), [None, "single"], 0.3
            ),
            "year_of_birth": self.mostly(
                str(self.randint(1975, 1990)),
                [None, "'0000'", "0000", "1980\n", "198", "N/A"],
                0.3,
            ),
            "date_joined": self.us_date(2017),
            "date_resigned": self.mostly(self.us_date(2020), null_markers, 0.4),
            "inactive_date": self.mostly(self.us_date(2020), null_markers, 0.4),
            "status": self.choice(["Active", "Inactive", "Inactive", "active", None]),
            "religion_id": self.choice([1, 2, 10, None]),
            "designation_id": self.choice([1, 2, 3, None]),
            "reporting_emp_1": self.mostly(
                self.choice(EMPLOYEE_NUMBERS), [None, 900, employee_no], 0.1
            ),
        }

    def attendance(self, record_id: int) -> dict:
        work_date = self.day()
        is_night_shift = self.random() < 0.2
        return {
            "attendance_id": record_id * 3001,
            "employee_no": self.number(),
            "project_code": self.mostly(
                self.choice("1129"), [None, "10", "01", " 1", "é", "😀", "￮"]
            ),
            "work_date": self.mostly(str(work_date), BAD_DATES, 0.05),
            "out_date": self.mostly(
                str(work_date + timedelta(is_night_shift)), BAD_DATES, 0.05
            ),
            "in_time": self.clock(22 if is_night_shift else 8),
            "out_time": self.clock(6 if is_night_shift else 16),
            "hourly_time": self.mostly(
                self.mostly(f"{self.gauss(8, 0.5):.2f}", ["0", "8"], 0.4),
                EDGE_CASE_HOURS,
            ),
            "shift_start": self.clock(22 if is_night_shift else 8),
            "shift_end": self.clock(6 if is_night_shift else 16),
            "received_at": make_timestamp(self.randrange(480) / 8),
        }

    def payslip(self, pay_id: int) -> dict:
        def make_amount(value: float):
            return self.mostly(
                round(value, 2),
                [None, 0.0, 0.0, -0.0, math.nan, math.inf, -math.inf],
                0.1,
            )

        base = self.choice([30000, self.uniform(2e4, 6e4)])
        bonus = 500.25
        levy = 1200.1
        discrepancy = self.mostly(0, [0.01, 999.5, 1000, -1000, 5000.5, -90000], 0.3)
        return {
            "pay_id": pay_id,
            "employee_no": self.number(),
            "pay_month": self.mostly(
                str(self.day())[:7], [None, "2022-13", "2022-1", "0000-00", "a/b"]
            ),
            "total_earnings_2": make_amount(base + bonus),
            "total_deduction": make_amount(levy),
            "net_salary": make_amount(base + bonus - levy + discrepancy),
            "base_pay": make_amount(base),
            "site_bonus": make_amount(bonus),
            "income_levy": make_amount(levy),
            "days_paid": make_amount(22),
            "pay_grade": self.choice(["1", " 2 ", "NA", "", None]),
            "day_wage": self.choice(["1250.5", "1,250.00", "\\N", "NULL"]),
            "pay_note": self.mostly(None, REMARKS),
            "received_at": make_timestamp(self.randrange(60)),
        }

    def leave(self) -> dict:
        leave_date = self.day()
        applied_date = leave_date + timedelta(
            self.choice([-30, -1, 0, 1, 2, 9, 600, 601])
        )
        date_formats = ["{0}", "{0.month}/{0.day}/{0.year}"]
        applied_text = self.choice(["{}", "{} 09:00:00", " \t{}\n9:00"]).format(
            self.choice(date_formats).format(applied_date)
        )
        return {
            "employee_no": self.number(),
            "leave_date": self.mostly(
                self.choice(date_formats).format(leave_date), BAD_DATES
            ),
            "applied_date": self.mostly(applied_text, BAD_DATES),
            "leave_type": self.mostly(
                self.choice(["Full Day", "Half Day"]), [None, "full day"]
            ),
            "apply_type": self.mostly(
                self.choice(["Anual", "Casual"]), [None, "Annual", "\\N"]
            ),
            "remarks": self.choice(REMARKS),
        }

    def update(self, update_id: int) -> dict:
        return {
            **self.person(self.number()),
            "update_id": update_id,
            "change_kind": self.mostly(
                "upsert", ["delete", "delete", "draft", None], 0.4
            ),
            "effective_at": make_timestamp(self.choice([-1, 0, 30.9, 31, *range(60)])),
            "received_at": make_timestamp(self.randrange(60)),
            "reporting_emp_1": self.choice([None, 3]),
            "status": "Active",
        }

    def sheet(self) -> str | None:
        columns = self.sample(list(EXPORT_HEADERS["attendance"].items()), 10)
        columns = self.mostly(
            columns,
            [columns[2:], columns + columns[:1], [*columns, ("x", "Note")]],
            0.4,
        )
        templates = ["{}"] * 12 + [
            '"{}"',
            '"{}"',
            '"{},""x"""',
            '"{}"tail',
            'a"{}',
            '"NA"',
        ]

        def format_line(cells: list, noise_rate: float) -> str:
            cells = [
                "" if cell is None else str(cell).replace("\n", "") for cell in cells
            ]
            return ",".join(
                self.mostly("{}", templates, noise_rate).format(cell) for cell in cells
            )

        header = format_line([title for _, title in columns], 0.05)
        lines = [header]
        for record in map(self.attendance, range(self.randrange(12))):
            line = format_line([record.get(name) for name, _ in columns], 0.5)
            lines.append(
                self.mostly(
                    line, ["", " ", header, line + ",", line[:9], '"' + line], 0.3
                )
            )
        text = self.choice(["", "\ufeff", "\n\r\n"]) + self.choice(["\n", "\r\n"]).join(
            lines
        )
        return self.mostly(text + self.choice(["", "\n"]), [None, "", "\ufeff\r\n\n"])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every raw table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    records = [generator.attendance(i) for i in range(1500)]
    resent = [{**row, "received_at": make_timestamp(70)} for row in records[:60]]
    corrected = [
        {**generator.attendance(i), "received_at": make_timestamp(80)}
        for i in range(30, 120)
    ]
    payslips = [generator.payslip(i) for i in range(-5, 400)]
    reposted = [
        {**row, "pay_id": 1000 + i}
        for i, row in enumerate(generator.choices(payslips, k=60))
    ]
    csv_texts = [generator.sheet() for _ in range(60)]
    return {
        "employees": generator.with_copies(
            [
                generator.person(n)
                for n in EMPLOYEE_NUMBERS
                + EMPLOYEE_NUMBERS[:8]
                + [HOT_EMPLOYEE_NO] * 35
            ]
        ),
        "attendance": generator.with_copies(records + resent + corrected),
        "attendance_files": [
            {
                "file_id": i,
                "file_name": "sheet.csv",
                "received_at": make_timestamp(i),
                "csv_text": text,
            }
            for i, text in enumerate(csv_texts + csv_texts[:20])
        ],
        "salary": payslips + reposted,
        "leaves": generator.with_copies([generator.leave() for _ in range(500)]),
        "employee_updates": generator.with_copies(
            [generator.update(i * 70001) for i in range(120)]
        ),
        "holidays": [
            {"holiday_date": d}
            for d in ["2022-01-01", "2021-12-25", "2019-05-05"] * 2 + BAD_DATES
        ],
        "salary_dictionary": [
            {
                "earnings": "Base Pay",
                "deductions": "INCOME  levy",
                "display_totals": "Base Pay",
            },
            {"earnings": " base pay ", "deductions": " ", "display_other": "Days Paid"},
            {
                "earnings": "Site-Bonus",
                "display_totals": "Net Salary",
                "display_other": "Pay Grade",
            },
            {
                "earnings": "Fund 0.5%",
                "deductions": "Loan Repayment",
                "display_totals": "",
            },
        ],
        "reason_phrases": [
            {"phrase": phrase} for phrase in [*PHRASES, *PHRASES[:2], None]
        ],
    }
